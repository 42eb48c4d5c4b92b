WITH i AS (SELECT PONumber, coalesce(max(Freight), 0)::DOUBLE AS freight FROM vendor_invoice GROUP BY 1),
p AS (SELECT *, greatest(coalesce(Dollars, 0), 0)::DOUBLE AS paid FROM purchases),
q AS (SELECT p.*, sum(paid) OVER o AS all_paid, count(*) OVER o AS all_lines FROM p WINDOW o AS (PARTITION BY PONumber)),
b AS (SELECT q.VendorNumber, q.Brand, coalesce(sum(q.Dollars), 0)::DECIMAL(25,4) AS PurchaseDollars,
             coalesce(sum(freight * CASE WHEN all_paid > 0 THEN paid / all_paid ELSE 1.0::DOUBLE / all_lines END), 0) AS Freight
      FROM q LEFT JOIN i USING (PONumber) GROUP BY 1, 2),
s AS (SELECT VendorNo, Brand, sum(SalesDollars) AS sales, sum(ExciseTax) AS tax FROM retail_sales GROUP BY 1, 2)
SELECT b.*, coalesce(sales, 0)::DECIMAL(25,4) AS SalesDollars, coalesce(tax, 0)::DECIMAL(25,4) AS ExciseTax,
       (coalesce(sales, 0) - PurchaseDollars - coalesce(tax, 0))::DOUBLE - Freight AS NetProfit
FROM b LEFT JOIN s ON s.VendorNo = b.VendorNumber AND s.Brand = b.Brand
