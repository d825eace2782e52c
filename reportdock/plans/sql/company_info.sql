SELECT companyid, bbgcode, isincode, listingcountry AS country FROM companyinfo
