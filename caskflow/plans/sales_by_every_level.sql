WITH s AS (SELECT *, date_trunc('month', SalesDate)::DATE AS month FROM retail_sales)
SELECT Store, VendorNo, month, count(*) AS lines, coalesce(sum(SalesQuantity), 0)::BIGINT AS SalesQuantity,
       coalesce(sum(SalesDollars), 0) AS SalesDollars, coalesce(sum(ExciseTax), 0) AS ExciseTax
FROM s GROUP BY CUBE (Store, VendorNo, month)
