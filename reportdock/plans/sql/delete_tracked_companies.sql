SELECT * FROM company_track ANTI JOIN broker_research USING (snowflake_companyid)
