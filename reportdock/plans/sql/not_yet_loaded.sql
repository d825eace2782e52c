SELECT * FROM research_staging ANTI JOIN broker_research USING (country, versionid)
