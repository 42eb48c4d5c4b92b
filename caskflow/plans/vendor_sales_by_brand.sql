SELECT Brand, CAST(coalesce(sum(SalesQuantity), 0) AS BIGINT) AS SalesQuantity, CAST(coalesce(sum(SalesPrice), 0) AS DECIMAL(25,4)) AS SalesPrice,
       CAST(coalesce(sum(ExciseTax), 0) AS DECIMAL(25,4)) AS ExciseTax, CAST(coalesce(sum(SalesDollars), 0) AS DECIMAL(25,4)) AS SalesDollars
FROM retail_sales WHERE VendorNo = 5523 GROUP BY 1
