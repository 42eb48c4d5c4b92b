WITH u AS (SELECT * FROM purchases l WHERE NOT EXISTS (SELECT 1 FROM purchase_prices p WHERE p.VendorNumber = l.VendorNumber AND p.Brand = l.Brand))
SELECT VendorNumber, count(*) AS lines, CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS Quantity, CAST(coalesce(sum(Dollars), 0) AS DECIMAL(25,4)) AS Dollars,
       count(*) FILTER (WHERE Brand IN (SELECT Brand FROM purchase_prices WHERE Brand IS NOT NULL)) AS brand_listed_elsewhere
FROM u GROUP BY 1
