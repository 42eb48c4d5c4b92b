WITH kept AS (
  SELECT VendorNumber, Freight FROM (SELECT *, row_number() OVER (PARTITION BY PONumber) AS rn FROM vendor_invoice WHERE PONumber IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT VendorNumber, Freight FROM vendor_invoice WHERE PONumber IS NULL)
SELECT VendorNumber, count(*) AS invoices, CAST(sum(Freight) AS DECIMAL(25,4)) AS Freight FROM kept GROUP BY 1
