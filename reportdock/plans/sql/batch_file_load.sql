-- uses: newest_batch_records
SELECT * FROM newest_batch_records
UNION ALL
SELECT *, NULL FROM broker_research ANTI JOIN newest_batch_records USING (country, versionid)
