SELECT date_trunc('month', SalesDate)::DATE AS month, count(*) AS lines,
       CAST(coalesce(sum(SalesQuantity), 0) AS BIGINT) AS SalesQuantity, CAST(coalesce(sum(SalesDollars), 0) AS DECIMAL(25,4)) AS SalesDollars
FROM retail_sales WHERE SalesDate IS NOT NULL GROUP BY 1
