SELECT companyid, bbgcode, isincode, listingcountry AS country
FROM companyinfo
WHERE listingcountry IN ('South Korea', 'Veldrany', 'Ile d''Orvane', 'São Torvão')
