WITH pg AS (
  SELECT l.VendorNumber, regexp_replace(l.VendorName, ' +$', '') AS VendorName, regexp_replace(l.Description, ' +$', '') AS Description, l.Brand,
         p.Price AS ActualPrice, p.PurchasePrice, regexp_replace(p.Volume, ' +$', '') AS Volume,
         CAST(sum(l.Quantity) AS BIGINT) AS TotalPurchaseQuantity,
         CAST(sum(l.Dollars) AS DECIMAL(25,4)) AS TotalPurchaseDollars
  FROM purchases l JOIN purchase_prices p ON l.VendorNumber = p.VendorNumber AND l.Brand = p.Brand
  GROUP BY 1, 2, 3, 4, 5, 6, 7
),
sg AS (
  SELECT VendorNo, regexp_replace(VendorName, ' +$', '') AS VendorName, Brand,
         CAST(sum(SalesQuantity) AS BIGINT) AS TotalSalesQuantity,
         CAST(sum(ExciseTax) AS DECIMAL(25,4)) AS TotalExciseTax,
         CAST(sum(SalesPrice) AS DECIMAL(25,4)) AS TotalSalesPrice,
         CAST(sum(SalesDollars) AS DECIMAL(25,4)) AS TotalSalesDollars
  FROM retail_sales GROUP BY 1, 2, 3
),
fg AS (SELECT VendorNumber, CAST(sum(Freight) AS DECIMAL(25,4)) AS Freight FROM vendor_invoice GROUP BY 1),
joined AS (
  SELECT pg.VendorNumber, pg.VendorName, pg.Description, pg.Brand, pg.PurchasePrice, pg.ActualPrice, pg.Volume,
         pg.TotalPurchaseQuantity, pg.TotalPurchaseDollars, sg.TotalSalesQuantity, sg.TotalSalesDollars,
         sg.TotalExciseTax, fg.Freight AS TotalAdditionalCharges, sg.TotalSalesPrice
  FROM pg LEFT JOIN sg ON pg.VendorNumber = sg.VendorNo AND pg.Brand = sg.Brand
          LEFT JOIN fg ON pg.VendorNumber = fg.VendorNumber
),
filled AS (
  SELECT DISTINCT VendorNumber, VendorName, Description, Brand,
         coalesce(PurchasePrice, 0) AS PurchasePrice, coalesce(ActualPrice, 0) AS ActualPrice, Volume,
         coalesce(TotalPurchaseQuantity, 0) AS TotalPurchaseQuantity,
         coalesce(TotalPurchaseDollars, 0) AS TotalPurchaseDollars,
         coalesce(TotalSalesQuantity, 0) AS TotalSalesQuantity,
         coalesce(TotalSalesDollars, 0) AS TotalSalesDollars,
         coalesce(TotalExciseTax, 0) AS TotalExciseTax,
         coalesce(TotalAdditionalCharges, 0) AS TotalAdditionalCharges,
         coalesce(TotalSalesPrice, 0) AS TotalSalesPrice
  FROM joined
),
summary AS (
  SELECT VendorNumber, regexp_replace(VendorName, '^[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS VendorName, regexp_replace(Description, '^[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS Description, Brand,
         CAST(PurchasePrice AS DECIMAL(15,4)) AS PurchasePrice, CAST(ActualPrice AS DECIMAL(15,4)) AS ActualPrice,
         CAST(coalesce(CASE WHEN regexp_full_match(regexp_replace(Volume, '^[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
                            THEN TRY_CAST(regexp_replace(Volume, '^[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DECIMAL(15,4)) END, 0) AS DECIMAL(15,4)) AS Volume,
         TotalPurchaseQuantity, CAST(TotalPurchaseDollars AS DECIMAL(15,4)) AS TotalPurchaseDollars,
         TotalSalesQuantity, CAST(TotalSalesDollars AS DECIMAL(15,4)) AS TotalSalesDollars,
         CAST(TotalExciseTax AS DECIMAL(15,4)) AS TotalExciseTax,
         CAST(TotalAdditionalCharges AS DECIMAL(15,4)) AS TotalAdditionalCharges,
         CAST(TotalSalesPrice AS DECIMAL(15,4)) AS TotalSalesPrice,
         CAST(TotalSalesDollars - TotalPurchaseDollars AS DECIMAL(15,4)) AS GrossProfit,
         CAST(CAST(CASE WHEN CAST(TotalSalesDollars * 10000 AS HUGEINT) <> 0 THEN sign(CAST((TotalSalesDollars - TotalPurchaseDollars) * 10000 AS HUGEINT)) * sign(CAST(TotalSalesDollars * 10000 AS HUGEINT)) * ((2 * abs(1000000 * CAST((TotalSalesDollars - TotalPurchaseDollars) * 10000 AS HUGEINT)) + abs(CAST(TotalSalesDollars * 10000 AS HUGEINT))) // (2 * abs(CAST(TotalSalesDollars * 10000 AS HUGEINT)))) ELSE 0 END AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(15,4)) AS ProfitMargin,
         CAST(CAST(CASE WHEN CAST(TotalPurchaseQuantity AS HUGEINT) <> 0 THEN sign(CAST(TotalSalesQuantity AS HUGEINT)) * sign(CAST(TotalPurchaseQuantity AS HUGEINT)) * ((2 * abs(10000 * CAST(TotalSalesQuantity AS HUGEINT)) + abs(CAST(TotalPurchaseQuantity AS HUGEINT))) // (2 * abs(CAST(TotalPurchaseQuantity AS HUGEINT)))) ELSE 0 END AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(15,4)) AS StockTurnOver,
         CAST(CAST(CASE WHEN CAST(TotalPurchaseDollars * 10000 AS HUGEINT) <> 0 THEN sign(CAST(TotalSalesDollars * 10000 AS HUGEINT)) * sign(CAST(TotalPurchaseDollars * 10000 AS HUGEINT)) * ((2 * abs(10000 * CAST(TotalSalesDollars * 10000 AS HUGEINT)) + abs(CAST(TotalPurchaseDollars * 10000 AS HUGEINT))) // (2 * abs(CAST(TotalPurchaseDollars * 10000 AS HUGEINT)))) ELSE 0 END AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(15,4)) AS SalesToPurchaseRatio
  FROM filled
),
p AS (SELECT * FROM summary WHERE GrossProfit > 0 AND ProfitMargin > 0 AND TotalSalesQuantity > 0)
, c AS (SELECT count(*) AS n, count(VendorNumber) AS c0, count(VendorName) AS c1, count(Description) AS c2, count(Brand) AS c3, count(PurchasePrice) AS c4, count(ActualPrice) AS c5, count(Volume) AS c6, count(TotalPurchaseQuantity) AS c7, count(TotalPurchaseDollars) AS c8, count(TotalSalesQuantity) AS c9, count(TotalSalesDollars) AS c10, count(TotalExciseTax) AS c11, count(TotalAdditionalCharges) AS c12, count(TotalSalesPrice) AS c13, count(GrossProfit) AS c14, count(ProfitMargin) AS c15, count(StockTurnOver) AS c16, count(SalesToPurchaseRatio) AS c17 FROM summary)
SELECT 1 AS position, 'VendorNumber' AS "column", 'bigint' AS type, c0 AS non_null, n AS rows FROM c UNION ALL SELECT 2 AS position, 'VendorName' AS "column", 'string' AS type, c1 AS non_null, n AS rows FROM c UNION ALL SELECT 3 AS position, 'Description' AS "column", 'string' AS type, c2 AS non_null, n AS rows FROM c UNION ALL SELECT 4 AS position, 'Brand' AS "column", 'bigint' AS type, c3 AS non_null, n AS rows FROM c UNION ALL SELECT 5 AS position, 'PurchasePrice' AS "column", 'decimal(15,4)' AS type, c4 AS non_null, n AS rows FROM c UNION ALL SELECT 6 AS position, 'ActualPrice' AS "column", 'decimal(15,4)' AS type, c5 AS non_null, n AS rows FROM c UNION ALL SELECT 7 AS position, 'Volume' AS "column", 'decimal(15,4)' AS type, c6 AS non_null, n AS rows FROM c UNION ALL SELECT 8 AS position, 'TotalPurchaseQuantity' AS "column", 'bigint' AS type, c7 AS non_null, n AS rows FROM c UNION ALL SELECT 9 AS position, 'TotalPurchaseDollars' AS "column", 'decimal(15,4)' AS type, c8 AS non_null, n AS rows FROM c UNION ALL SELECT 10 AS position, 'TotalSalesQuantity' AS "column", 'bigint' AS type, c9 AS non_null, n AS rows FROM c UNION ALL SELECT 11 AS position, 'TotalSalesDollars' AS "column", 'decimal(15,4)' AS type, c10 AS non_null, n AS rows FROM c UNION ALL SELECT 12 AS position, 'TotalExciseTax' AS "column", 'decimal(15,4)' AS type, c11 AS non_null, n AS rows FROM c UNION ALL SELECT 13 AS position, 'TotalAdditionalCharges' AS "column", 'decimal(15,4)' AS type, c12 AS non_null, n AS rows FROM c UNION ALL SELECT 14 AS position, 'TotalSalesPrice' AS "column", 'decimal(15,4)' AS type, c13 AS non_null, n AS rows FROM c UNION ALL SELECT 15 AS position, 'GrossProfit' AS "column", 'decimal(15,4)' AS type, c14 AS non_null, n AS rows FROM c UNION ALL SELECT 16 AS position, 'ProfitMargin' AS "column", 'decimal(15,4)' AS type, c15 AS non_null, n AS rows FROM c UNION ALL SELECT 17 AS position, 'StockTurnOver' AS "column", 'decimal(15,4)' AS type, c16 AS non_null, n AS rows FROM c UNION ALL SELECT 18 AS position, 'SalesToPurchaseRatio' AS "column", 'decimal(15,4)' AS type, c17 AS non_null, n AS rows FROM c
