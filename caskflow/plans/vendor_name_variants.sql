WITH n AS (
  SELECT VendorNumber, VendorName FROM purchases UNION ALL SELECT VendorNumber, VendorName FROM purchase_prices
  UNION ALL SELECT VendorNo, VendorName FROM retail_sales UNION ALL SELECT VendorNumber, VendorName FROM vendor_invoice),
c AS (SELECT VendorNumber, regexp_replace(VendorName, ' +$', '') AS VendorName, count(*) AS rows FROM n WHERE VendorName IS NOT NULL GROUP BY 1, 2)
SELECT * FROM c WHERE VendorNumber IN (SELECT VendorNumber FROM c GROUP BY 1 HAVING count(*) >= 2)
   OR (VendorNumber IS NULL AND (SELECT count(*) FROM c WHERE VendorNumber IS NULL) >= 2)
