-- uses: listed_rows
SELECT page_id, pos, contributor, analyst, date_text, company, headline, report_type AS doctype,
       pages_text, company_link, document_link
FROM listed_rows
