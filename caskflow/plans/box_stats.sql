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
, l AS (SELECT 'VendorNumber' AS column_name, CAST(VendorNumber AS DOUBLE) AS value FROM summary UNION ALL SELECT 'Brand' AS column_name, CAST(Brand AS DOUBLE) AS value FROM summary UNION ALL SELECT 'PurchasePrice' AS column_name, CAST(PurchasePrice AS DOUBLE) AS value FROM summary UNION ALL SELECT 'ActualPrice' AS column_name, CAST(ActualPrice AS DOUBLE) AS value FROM summary UNION ALL SELECT 'Volume' AS column_name, CAST(Volume AS DOUBLE) AS value FROM summary UNION ALL SELECT 'TotalPurchaseQuantity' AS column_name, CAST(TotalPurchaseQuantity AS DOUBLE) AS value FROM summary UNION ALL SELECT 'TotalPurchaseDollars' AS column_name, CAST(TotalPurchaseDollars AS DOUBLE) AS value FROM summary UNION ALL SELECT 'TotalSalesQuantity' AS column_name, CAST(TotalSalesQuantity AS DOUBLE) AS value FROM summary UNION ALL SELECT 'TotalSalesDollars' AS column_name, CAST(TotalSalesDollars AS DOUBLE) AS value FROM summary UNION ALL SELECT 'TotalExciseTax' AS column_name, CAST(TotalExciseTax AS DOUBLE) AS value FROM summary UNION ALL SELECT 'TotalAdditionalCharges' AS column_name, CAST(TotalAdditionalCharges AS DOUBLE) AS value FROM summary UNION ALL SELECT 'TotalSalesPrice' AS column_name, CAST(TotalSalesPrice AS DOUBLE) AS value FROM summary UNION ALL SELECT 'GrossProfit' AS column_name, CAST(GrossProfit AS DOUBLE) AS value FROM summary UNION ALL SELECT 'ProfitMargin' AS column_name, CAST(ProfitMargin AS DOUBLE) AS value FROM summary UNION ALL SELECT 'StockTurnOver' AS column_name, CAST(StockTurnOver AS DOUBLE) AS value FROM summary UNION ALL SELECT 'SalesToPurchaseRatio' AS column_name, CAST(SalesToPurchaseRatio AS DOUBLE) AS value FROM summary),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 FROM l WHERE value IS NOT NULL GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.column_name AS "column", q1, median, q3, least(q1, min(value) FILTER (WHERE value >= lf)) AS lower_whisker,
       greatest(q3, max(value) FILTER (WHERE value <= uf)) AS upper_whisker, count(*) FILTER (WHERE value < lf OR value > uf) AS outliers
FROM f JOIN l ON f.column_name = l.column_name WHERE value IS NOT NULL GROUP BY f.column_name, q1, median, q3
