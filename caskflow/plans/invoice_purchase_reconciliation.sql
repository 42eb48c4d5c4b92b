WITH i AS (SELECT PONumber, count(*) AS r, sum(Quantity) AS q, sum(Dollars) AS d FROM vendor_invoice WHERE PONumber IS NOT NULL GROUP BY 1),
l AS (SELECT PONumber, count(*) AS r, sum(Quantity) AS q, sum(Dollars) AS d FROM purchases WHERE PONumber IS NOT NULL GROUP BY 1),
b AS (SELECT coalesce(i.PONumber, l.PONumber) AS PONumber,
  CAST(coalesce(i.r, 0) AS BIGINT) AS invoice_rows, CAST(coalesce(i.q, 0) AS BIGINT) AS invoice_quantity, CAST(coalesce(i.d, 0) AS DECIMAL(25,4)) AS invoice_dollars,
  CAST(coalesce(l.r, 0) AS BIGINT) AS line_rows, CAST(coalesce(l.q, 0) AS BIGINT) AS line_quantity, CAST(coalesce(l.d, 0) AS DECIMAL(25,4)) AS line_dollars
  FROM i FULL OUTER JOIN l ON i.PONumber = l.PONumber)
SELECT * FROM b WHERE invoice_rows = 0 OR line_rows = 0 OR invoice_quantity <> line_quantity OR invoice_dollars <> line_dollars
