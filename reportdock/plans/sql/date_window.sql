SELECT * FROM research_staging WHERE date_published BETWEEN DATE '2024-03-04' AND DATE '2024-03-06'
