-- uses: newest_batch_records
SELECT *,
       EXISTS (FROM broker_research b WHERE b.country = r.country AND b.versionid = r.versionid)
           AS replaced
FROM newest_batch_records r
