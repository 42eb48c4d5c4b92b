WITH s AS (
  SELECT VendorNumber, VendorName FROM purchases UNION ALL SELECT VendorNumber, VendorName FROM purchase_prices
  UNION ALL SELECT VendorNo, VendorName FROM retail_sales UNION ALL SELECT VendorNumber, VendorName FROM vendor_invoice
),
c AS (SELECT VendorNumber, trim(regexp_replace(lower(VendorName), '[\s\x{b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS name FROM s),
k AS (SELECT VendorNumber, name, count(*) AS n FROM c WHERE name <> '' GROUP BY ALL),
v AS (SELECT VendorNumber, name FROM k QUALIFY row_number() OVER (PARTITION BY VendorNumber ORDER BY n DESC, name) = 1),
p AS (SELECT *, list_distinct([name[i:i + 2] FOR i IN range(1, greatest(length(name) - 2, 1) + 1)]) AS pieces FROM v),
j AS (SELECT a.VendorNumber, b.VendorNumber AS OtherVendorNumber, a.name AS VendorName, b.name AS OtherVendorName,
             len(list_intersect(a.pieces, b.pieces)) AS shared, len(a.pieces) + len(b.pieces) AS total
      FROM p a JOIN p b ON a.VendorNumber < b.VendorNumber)
SELECT *, shared / (total - shared) AS similarity FROM j WHERE 100 * shared >= 70 * (total - shared)
