WITH m AS (SELECT date_trunc('month', SalesDate)::DATE AS month, count(*) AS lines,
       CAST(coalesce(sum(SalesQuantity), 0) AS BIGINT) AS SalesQuantity, CAST(coalesce(sum(SalesDollars), 0) AS DECIMAL(25,4)) AS SalesDollars
       FROM retail_sales WHERE SalesDate IS NOT NULL GROUP BY 1)
SELECT m.month, m.lines, m.SalesQuantity, m.SalesDollars,
       CASE WHEN prev.SalesDollars <> 0 THEN CAST(m.SalesDollars - prev.SalesDollars AS DOUBLE) / CAST(prev.SalesDollars AS DOUBLE) * 100.0 END AS growth
FROM m LEFT JOIN m prev ON prev.month = (m.month - INTERVAL 1 MONTH)::DATE
