SELECT VendorNo, Brand, count(*) AS lines, CAST(sum(SalesQuantity) AS BIGINT) AS TotalSalesQuantity,
       CAST(sum(ExciseTax) AS DECIMAL(25,4)) AS TotalExciseTax, CAST(sum(SalesPrice) AS DECIMAL(25,4)) AS TotalSalesPrice,
       CAST(sum(SalesDollars) AS DECIMAL(25,4)) AS TotalSalesDollars FROM retail_sales GROUP BY 1, 2
