WITH l AS (SELECT DISTINCT VendorNumber, PONumber, Brand FROM purchases),
b AS (SELECT VendorNumber, Brand, count(*) AS orders FROM l GROUP BY ALL),
v AS (SELECT VendorNumber, count(DISTINCT PONumber) AS orders FROM l GROUP BY ALL),
p AS (SELECT x.VendorNumber, x.Brand, y.Brand AS OtherBrand, count(*) AS together
      FROM l x JOIN l y ON x.VendorNumber = y.VendorNumber AND x.PONumber = y.PONumber AND x.Brand < y.Brand
      GROUP BY ALL HAVING count(*) >= 5),
e AS (SELECT p.*, one.orders::DOUBLE * other.orders / v.orders AS expected
      FROM p JOIN v USING (VendorNumber)
      JOIN b one ON one.VendorNumber = p.VendorNumber AND one.Brand = p.Brand
      JOIN b other ON other.VendorNumber = p.VendorNumber AND other.Brand = p.OtherBrand)
SELECT *, together / expected AS lift FROM e WHERE together > expected + 1.645 * sqrt(expected)
