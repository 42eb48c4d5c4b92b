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
, x AS (SELECT CAST(VendorNumber AS DOUBLE) AS c0, CAST(Brand AS DOUBLE) AS c1, CAST(PurchasePrice AS DOUBLE) AS c2, CAST(ActualPrice AS DOUBLE) AS c3, CAST(Volume AS DOUBLE) AS c4, CAST(TotalPurchaseQuantity AS DOUBLE) AS c5, CAST(TotalPurchaseDollars AS DOUBLE) AS c6, CAST(TotalSalesQuantity AS DOUBLE) AS c7, CAST(TotalSalesDollars AS DOUBLE) AS c8, CAST(TotalExciseTax AS DOUBLE) AS c9, CAST(TotalAdditionalCharges AS DOUBLE) AS c10, CAST(TotalSalesPrice AS DOUBLE) AS c11, CAST(GrossProfit AS DOUBLE) AS c12, CAST(ProfitMargin AS DOUBLE) AS c13, CAST(StockTurnOver AS DOUBLE) AS c14, CAST(SalesToPurchaseRatio AS DOUBLE) AS c15 FROM p)
SELECT 'VendorNumber' AS col_a, 'VendorNumber' AS col_b, CASE WHEN count(*) FILTER (WHERE c0 IS NOT NULL) >= 2 AND var_pop(c0) > 0 THEN 1.0 END AS corr FROM x UNION ALL SELECT 'VendorNumber' AS col_a, 'Brand' AS col_b, CASE WHEN regr_count(c1, c0) >= 2 AND regr_sxx(c1, c0) > 0 AND regr_syy(c1, c0) > 0 THEN regr_sxy(c1, c0) / sqrt(regr_sxx(c1, c0) * regr_syy(c1, c0)) END AS corr FROM x UNION ALL SELECT 'VendorNumber' AS col_a, 'PurchasePrice' AS col_b, CASE WHEN regr_count(c2, c0) >= 2 AND regr_sxx(c2, c0) > 0 AND regr_syy(c2, c0) > 0 THEN regr_sxy(c2, c0) / sqrt(regr_sxx(c2, c0) * regr_syy(c2, c0)) END AS corr FROM x UNION ALL SELECT 'VendorNumber' AS col_a, 'ActualPrice' AS col_b, CASE WHEN regr_count(c3, c0) >= 2 AND regr_sxx(c3, c0) > 0 AND regr_syy(c3, c0) > 0 THEN regr_sxy(c3, c0) / sqrt(regr_sxx(c3, c0) * regr_syy(c3, c0)) END AS corr FROM x UNION ALL SELECT 'VendorNumber' AS col_a, 'Volume' AS col_b, CASE WHEN regr_count(c4, c0) >= 2 AND regr_sxx(c4, c0) > 0 AND regr_syy(c4, c0) > 0 THEN regr_sxy(c4, c0) / sqrt(regr_sxx(c4, c0) * regr_syy(c4, c0)) END AS corr FROM x UNION ALL SELECT 'VendorNumber' AS col_a, 'TotalPurchaseQuantity' AS col_b, CASE WHEN regr_count(c5, c0) >= 2 AND regr_sxx(c5, c0) > 0 AND regr_syy(c5, c0) > 0 THEN regr_sxy(c5, c0) / sqrt(regr_sxx(c5, c0) * regr_syy(c5, c0)) END AS corr FROM x UNION ALL SELECT 'VendorNumber' AS col_a, 'TotalPurchaseDollars' AS col_b, CASE WHEN regr_count(c6, c0) >= 2 AND regr_sxx(c6, c0) > 0 AND regr_syy(c6, c0) > 0 THEN regr_sxy(c6, c0) / sqrt(regr_sxx(c6, c0) * regr_syy(c6, c0)) END AS corr FROM x UNION ALL SELECT 'VendorNumber' AS col_a, 'TotalSalesQuantity' AS col_b, CASE WHEN regr_count(c7, c0) >= 2 AND regr_sxx(c7, c0) > 0 AND regr_syy(c7, c0) > 0 THEN regr_sxy(c7, c0) / sqrt(regr_sxx(c7, c0) * regr_syy(c7, c0)) END AS corr FROM x UNION ALL SELECT 'VendorNumber' AS col_a, 'TotalSalesDollars' AS col_b, CASE WHEN regr_count(c8, c0) >= 2 AND regr_sxx(c8, c0) > 0 AND regr_syy(c8, c0) > 0 THEN regr_sxy(c8, c0) / sqrt(regr_sxx(c8, c0) * regr_syy(c8, c0)) END AS corr FROM x UNION ALL SELECT 'VendorNumber' AS col_a, 'TotalExciseTax' AS col_b, CASE WHEN regr_count(c9, c0) >= 2 AND regr_sxx(c9, c0) > 0 AND regr_syy(c9, c0) > 0 THEN regr_sxy(c9, c0) / sqrt(regr_sxx(c9, c0) * regr_syy(c9, c0)) END AS corr FROM x UNION ALL SELECT 'VendorNumber' AS col_a, 'TotalAdditionalCharges' AS col_b, CASE WHEN regr_count(c10, c0) >= 2 AND regr_sxx(c10, c0) > 0 AND regr_syy(c10, c0) > 0 THEN regr_sxy(c10, c0) / sqrt(regr_sxx(c10, c0) * regr_syy(c10, c0)) END AS corr FROM x UNION ALL SELECT 'VendorNumber' AS col_a, 'TotalSalesPrice' AS col_b, CASE WHEN regr_count(c11, c0) >= 2 AND regr_sxx(c11, c0) > 0 AND regr_syy(c11, c0) > 0 THEN regr_sxy(c11, c0) / sqrt(regr_sxx(c11, c0) * regr_syy(c11, c0)) END AS corr FROM x UNION ALL SELECT 'VendorNumber' AS col_a, 'GrossProfit' AS col_b, CASE WHEN regr_count(c12, c0) >= 2 AND regr_sxx(c12, c0) > 0 AND regr_syy(c12, c0) > 0 THEN regr_sxy(c12, c0) / sqrt(regr_sxx(c12, c0) * regr_syy(c12, c0)) END AS corr FROM x UNION ALL SELECT 'VendorNumber' AS col_a, 'ProfitMargin' AS col_b, CASE WHEN regr_count(c13, c0) >= 2 AND regr_sxx(c13, c0) > 0 AND regr_syy(c13, c0) > 0 THEN regr_sxy(c13, c0) / sqrt(regr_sxx(c13, c0) * regr_syy(c13, c0)) END AS corr FROM x UNION ALL SELECT 'VendorNumber' AS col_a, 'StockTurnOver' AS col_b, CASE WHEN regr_count(c14, c0) >= 2 AND regr_sxx(c14, c0) > 0 AND regr_syy(c14, c0) > 0 THEN regr_sxy(c14, c0) / sqrt(regr_sxx(c14, c0) * regr_syy(c14, c0)) END AS corr FROM x UNION ALL SELECT 'VendorNumber' AS col_a, 'SalesToPurchaseRatio' AS col_b, CASE WHEN regr_count(c15, c0) >= 2 AND regr_sxx(c15, c0) > 0 AND regr_syy(c15, c0) > 0 THEN regr_sxy(c15, c0) / sqrt(regr_sxx(c15, c0) * regr_syy(c15, c0)) END AS corr FROM x UNION ALL SELECT 'Brand' AS col_a, 'VendorNumber' AS col_b, CASE WHEN regr_count(c0, c1) >= 2 AND regr_sxx(c0, c1) > 0 AND regr_syy(c0, c1) > 0 THEN regr_sxy(c0, c1) / sqrt(regr_sxx(c0, c1) * regr_syy(c0, c1)) END AS corr FROM x UNION ALL SELECT 'Brand' AS col_a, 'Brand' AS col_b, CASE WHEN count(*) FILTER (WHERE c1 IS NOT NULL) >= 2 AND var_pop(c1) > 0 THEN 1.0 END AS corr FROM x UNION ALL SELECT 'Brand' AS col_a, 'PurchasePrice' AS col_b, CASE WHEN regr_count(c2, c1) >= 2 AND regr_sxx(c2, c1) > 0 AND regr_syy(c2, c1) > 0 THEN regr_sxy(c2, c1) / sqrt(regr_sxx(c2, c1) * regr_syy(c2, c1)) END AS corr FROM x UNION ALL SELECT 'Brand' AS col_a, 'ActualPrice' AS col_b, CASE WHEN regr_count(c3, c1) >= 2 AND regr_sxx(c3, c1) > 0 AND regr_syy(c3, c1) > 0 THEN regr_sxy(c3, c1) / sqrt(regr_sxx(c3, c1) * regr_syy(c3, c1)) END AS corr FROM x UNION ALL SELECT 'Brand' AS col_a, 'Volume' AS col_b, CASE WHEN regr_count(c4, c1) >= 2 AND regr_sxx(c4, c1) > 0 AND regr_syy(c4, c1) > 0 THEN regr_sxy(c4, c1) / sqrt(regr_sxx(c4, c1) * regr_syy(c4, c1)) END AS corr FROM x UNION ALL SELECT 'Brand' AS col_a, 'TotalPurchaseQuantity' AS col_b, CASE WHEN regr_count(c5, c1) >= 2 AND regr_sxx(c5, c1) > 0 AND regr_syy(c5, c1) > 0 THEN regr_sxy(c5, c1) / sqrt(regr_sxx(c5, c1) * regr_syy(c5, c1)) END AS corr FROM x UNION ALL SELECT 'Brand' AS col_a, 'TotalPurchaseDollars' AS col_b, CASE WHEN regr_count(c6, c1) >= 2 AND regr_sxx(c6, c1) > 0 AND regr_syy(c6, c1) > 0 THEN regr_sxy(c6, c1) / sqrt(regr_sxx(c6, c1) * regr_syy(c6, c1)) END AS corr FROM x UNION ALL SELECT 'Brand' AS col_a, 'TotalSalesQuantity' AS col_b, CASE WHEN regr_count(c7, c1) >= 2 AND regr_sxx(c7, c1) > 0 AND regr_syy(c7, c1) > 0 THEN regr_sxy(c7, c1) / sqrt(regr_sxx(c7, c1) * regr_syy(c7, c1)) END AS corr FROM x UNION ALL SELECT 'Brand' AS col_a, 'TotalSalesDollars' AS col_b, CASE WHEN regr_count(c8, c1) >= 2 AND regr_sxx(c8, c1) > 0 AND regr_syy(c8, c1) > 0 THEN regr_sxy(c8, c1) / sqrt(regr_sxx(c8, c1) * regr_syy(c8, c1)) END AS corr FROM x UNION ALL SELECT 'Brand' AS col_a, 'TotalExciseTax' AS col_b, CASE WHEN regr_count(c9, c1) >= 2 AND regr_sxx(c9, c1) > 0 AND regr_syy(c9, c1) > 0 THEN regr_sxy(c9, c1) / sqrt(regr_sxx(c9, c1) * regr_syy(c9, c1)) END AS corr FROM x UNION ALL SELECT 'Brand' AS col_a, 'TotalAdditionalCharges' AS col_b, CASE WHEN regr_count(c10, c1) >= 2 AND regr_sxx(c10, c1) > 0 AND regr_syy(c10, c1) > 0 THEN regr_sxy(c10, c1) / sqrt(regr_sxx(c10, c1) * regr_syy(c10, c1)) END AS corr FROM x UNION ALL SELECT 'Brand' AS col_a, 'TotalSalesPrice' AS col_b, CASE WHEN regr_count(c11, c1) >= 2 AND regr_sxx(c11, c1) > 0 AND regr_syy(c11, c1) > 0 THEN regr_sxy(c11, c1) / sqrt(regr_sxx(c11, c1) * regr_syy(c11, c1)) END AS corr FROM x UNION ALL SELECT 'Brand' AS col_a, 'GrossProfit' AS col_b, CASE WHEN regr_count(c12, c1) >= 2 AND regr_sxx(c12, c1) > 0 AND regr_syy(c12, c1) > 0 THEN regr_sxy(c12, c1) / sqrt(regr_sxx(c12, c1) * regr_syy(c12, c1)) END AS corr FROM x UNION ALL SELECT 'Brand' AS col_a, 'ProfitMargin' AS col_b, CASE WHEN regr_count(c13, c1) >= 2 AND regr_sxx(c13, c1) > 0 AND regr_syy(c13, c1) > 0 THEN regr_sxy(c13, c1) / sqrt(regr_sxx(c13, c1) * regr_syy(c13, c1)) END AS corr FROM x UNION ALL SELECT 'Brand' AS col_a, 'StockTurnOver' AS col_b, CASE WHEN regr_count(c14, c1) >= 2 AND regr_sxx(c14, c1) > 0 AND regr_syy(c14, c1) > 0 THEN regr_sxy(c14, c1) / sqrt(regr_sxx(c14, c1) * regr_syy(c14, c1)) END AS corr FROM x UNION ALL SELECT 'Brand' AS col_a, 'SalesToPurchaseRatio' AS col_b, CASE WHEN regr_count(c15, c1) >= 2 AND regr_sxx(c15, c1) > 0 AND regr_syy(c15, c1) > 0 THEN regr_sxy(c15, c1) / sqrt(regr_sxx(c15, c1) * regr_syy(c15, c1)) END AS corr FROM x UNION ALL SELECT 'PurchasePrice' AS col_a, 'VendorNumber' AS col_b, CASE WHEN regr_count(c0, c2) >= 2 AND regr_sxx(c0, c2) > 0 AND regr_syy(c0, c2) > 0 THEN regr_sxy(c0, c2) / sqrt(regr_sxx(c0, c2) * regr_syy(c0, c2)) END AS corr FROM x UNION ALL SELECT 'PurchasePrice' AS col_a, 'Brand' AS col_b, CASE WHEN regr_count(c1, c2) >= 2 AND regr_sxx(c1, c2) > 0 AND regr_syy(c1, c2) > 0 THEN regr_sxy(c1, c2) / sqrt(regr_sxx(c1, c2) * regr_syy(c1, c2)) END AS corr FROM x UNION ALL SELECT 'PurchasePrice' AS col_a, 'PurchasePrice' AS col_b, CASE WHEN count(*) FILTER (WHERE c2 IS NOT NULL) >= 2 AND var_pop(c2) > 0 THEN 1.0 END AS corr FROM x UNION ALL SELECT 'PurchasePrice' AS col_a, 'ActualPrice' AS col_b, CASE WHEN regr_count(c3, c2) >= 2 AND regr_sxx(c3, c2) > 0 AND regr_syy(c3, c2) > 0 THEN regr_sxy(c3, c2) / sqrt(regr_sxx(c3, c2) * regr_syy(c3, c2)) END AS corr FROM x UNION ALL SELECT 'PurchasePrice' AS col_a, 'Volume' AS col_b, CASE WHEN regr_count(c4, c2) >= 2 AND regr_sxx(c4, c2) > 0 AND regr_syy(c4, c2) > 0 THEN regr_sxy(c4, c2) / sqrt(regr_sxx(c4, c2) * regr_syy(c4, c2)) END AS corr FROM x UNION ALL SELECT 'PurchasePrice' AS col_a, 'TotalPurchaseQuantity' AS col_b, CASE WHEN regr_count(c5, c2) >= 2 AND regr_sxx(c5, c2) > 0 AND regr_syy(c5, c2) > 0 THEN regr_sxy(c5, c2) / sqrt(regr_sxx(c5, c2) * regr_syy(c5, c2)) END AS corr FROM x UNION ALL SELECT 'PurchasePrice' AS col_a, 'TotalPurchaseDollars' AS col_b, CASE WHEN regr_count(c6, c2) >= 2 AND regr_sxx(c6, c2) > 0 AND regr_syy(c6, c2) > 0 THEN regr_sxy(c6, c2) / sqrt(regr_sxx(c6, c2) * regr_syy(c6, c2)) END AS corr FROM x UNION ALL SELECT 'PurchasePrice' AS col_a, 'TotalSalesQuantity' AS col_b, CASE WHEN regr_count(c7, c2) >= 2 AND regr_sxx(c7, c2) > 0 AND regr_syy(c7, c2) > 0 THEN regr_sxy(c7, c2) / sqrt(regr_sxx(c7, c2) * regr_syy(c7, c2)) END AS corr FROM x UNION ALL SELECT 'PurchasePrice' AS col_a, 'TotalSalesDollars' AS col_b, CASE WHEN regr_count(c8, c2) >= 2 AND regr_sxx(c8, c2) > 0 AND regr_syy(c8, c2) > 0 THEN regr_sxy(c8, c2) / sqrt(regr_sxx(c8, c2) * regr_syy(c8, c2)) END AS corr FROM x UNION ALL SELECT 'PurchasePrice' AS col_a, 'TotalExciseTax' AS col_b, CASE WHEN regr_count(c9, c2) >= 2 AND regr_sxx(c9, c2) > 0 AND regr_syy(c9, c2) > 0 THEN regr_sxy(c9, c2) / sqrt(regr_sxx(c9, c2) * regr_syy(c9, c2)) END AS corr FROM x UNION ALL SELECT 'PurchasePrice' AS col_a, 'TotalAdditionalCharges' AS col_b, CASE WHEN regr_count(c10, c2) >= 2 AND regr_sxx(c10, c2) > 0 AND regr_syy(c10, c2) > 0 THEN regr_sxy(c10, c2) / sqrt(regr_sxx(c10, c2) * regr_syy(c10, c2)) END AS corr FROM x UNION ALL SELECT 'PurchasePrice' AS col_a, 'TotalSalesPrice' AS col_b, CASE WHEN regr_count(c11, c2) >= 2 AND regr_sxx(c11, c2) > 0 AND regr_syy(c11, c2) > 0 THEN regr_sxy(c11, c2) / sqrt(regr_sxx(c11, c2) * regr_syy(c11, c2)) END AS corr FROM x UNION ALL SELECT 'PurchasePrice' AS col_a, 'GrossProfit' AS col_b, CASE WHEN regr_count(c12, c2) >= 2 AND regr_sxx(c12, c2) > 0 AND regr_syy(c12, c2) > 0 THEN regr_sxy(c12, c2) / sqrt(regr_sxx(c12, c2) * regr_syy(c12, c2)) END AS corr FROM x UNION ALL SELECT 'PurchasePrice' AS col_a, 'ProfitMargin' AS col_b, CASE WHEN regr_count(c13, c2) >= 2 AND regr_sxx(c13, c2) > 0 AND regr_syy(c13, c2) > 0 THEN regr_sxy(c13, c2) / sqrt(regr_sxx(c13, c2) * regr_syy(c13, c2)) END AS corr FROM x UNION ALL SELECT 'PurchasePrice' AS col_a, 'StockTurnOver' AS col_b, CASE WHEN regr_count(c14, c2) >= 2 AND regr_sxx(c14, c2) > 0 AND regr_syy(c14, c2) > 0 THEN regr_sxy(c14, c2) / sqrt(regr_sxx(c14, c2) * regr_syy(c14, c2)) END AS corr FROM x UNION ALL SELECT 'PurchasePrice' AS col_a, 'SalesToPurchaseRatio' AS col_b, CASE WHEN regr_count(c15, c2) >= 2 AND regr_sxx(c15, c2) > 0 AND regr_syy(c15, c2) > 0 THEN regr_sxy(c15, c2) / sqrt(regr_sxx(c15, c2) * regr_syy(c15, c2)) END AS corr FROM x UNION ALL SELECT 'ActualPrice' AS col_a, 'VendorNumber' AS col_b, CASE WHEN regr_count(c0, c3) >= 2 AND regr_sxx(c0, c3) > 0 AND regr_syy(c0, c3) > 0 THEN regr_sxy(c0, c3) / sqrt(regr_sxx(c0, c3) * regr_syy(c0, c3)) END AS corr FROM x UNION ALL SELECT 'ActualPrice' AS col_a, 'Brand' AS col_b, CASE WHEN regr_count(c1, c3) >= 2 AND regr_sxx(c1, c3) > 0 AND regr_syy(c1, c3) > 0 THEN regr_sxy(c1, c3) / sqrt(regr_sxx(c1, c3) * regr_syy(c1, c3)) END AS corr FROM x UNION ALL SELECT 'ActualPrice' AS col_a, 'PurchasePrice' AS col_b, CASE WHEN regr_count(c2, c3) >= 2 AND regr_sxx(c2, c3) > 0 AND regr_syy(c2, c3) > 0 THEN regr_sxy(c2, c3) / sqrt(regr_sxx(c2, c3) * regr_syy(c2, c3)) END AS corr FROM x UNION ALL SELECT 'ActualPrice' AS col_a, 'ActualPrice' AS col_b, CASE WHEN count(*) FILTER (WHERE c3 IS NOT NULL) >= 2 AND var_pop(c3) > 0 THEN 1.0 END AS corr FROM x UNION ALL SELECT 'ActualPrice' AS col_a, 'Volume' AS col_b, CASE WHEN regr_count(c4, c3) >= 2 AND regr_sxx(c4, c3) > 0 AND regr_syy(c4, c3) > 0 THEN regr_sxy(c4, c3) / sqrt(regr_sxx(c4, c3) * regr_syy(c4, c3)) END AS corr FROM x UNION ALL SELECT 'ActualPrice' AS col_a, 'TotalPurchaseQuantity' AS col_b, CASE WHEN regr_count(c5, c3) >= 2 AND regr_sxx(c5, c3) > 0 AND regr_syy(c5, c3) > 0 THEN regr_sxy(c5, c3) / sqrt(regr_sxx(c5, c3) * regr_syy(c5, c3)) END AS corr FROM x UNION ALL SELECT 'ActualPrice' AS col_a, 'TotalPurchaseDollars' AS col_b, CASE WHEN regr_count(c6, c3) >= 2 AND regr_sxx(c6, c3) > 0 AND regr_syy(c6, c3) > 0 THEN regr_sxy(c6, c3) / sqrt(regr_sxx(c6, c3) * regr_syy(c6, c3)) END AS corr FROM x UNION ALL SELECT 'ActualPrice' AS col_a, 'TotalSalesQuantity' AS col_b, CASE WHEN regr_count(c7, c3) >= 2 AND regr_sxx(c7, c3) > 0 AND regr_syy(c7, c3) > 0 THEN regr_sxy(c7, c3) / sqrt(regr_sxx(c7, c3) * regr_syy(c7, c3)) END AS corr FROM x UNION ALL SELECT 'ActualPrice' AS col_a, 'TotalSalesDollars' AS col_b, CASE WHEN regr_count(c8, c3) >= 2 AND regr_sxx(c8, c3) > 0 AND regr_syy(c8, c3) > 0 THEN regr_sxy(c8, c3) / sqrt(regr_sxx(c8, c3) * regr_syy(c8, c3)) END AS corr FROM x UNION ALL SELECT 'ActualPrice' AS col_a, 'TotalExciseTax' AS col_b, CASE WHEN regr_count(c9, c3) >= 2 AND regr_sxx(c9, c3) > 0 AND regr_syy(c9, c3) > 0 THEN regr_sxy(c9, c3) / sqrt(regr_sxx(c9, c3) * regr_syy(c9, c3)) END AS corr FROM x UNION ALL SELECT 'ActualPrice' AS col_a, 'TotalAdditionalCharges' AS col_b, CASE WHEN regr_count(c10, c3) >= 2 AND regr_sxx(c10, c3) > 0 AND regr_syy(c10, c3) > 0 THEN regr_sxy(c10, c3) / sqrt(regr_sxx(c10, c3) * regr_syy(c10, c3)) END AS corr FROM x UNION ALL SELECT 'ActualPrice' AS col_a, 'TotalSalesPrice' AS col_b, CASE WHEN regr_count(c11, c3) >= 2 AND regr_sxx(c11, c3) > 0 AND regr_syy(c11, c3) > 0 THEN regr_sxy(c11, c3) / sqrt(regr_sxx(c11, c3) * regr_syy(c11, c3)) END AS corr FROM x UNION ALL SELECT 'ActualPrice' AS col_a, 'GrossProfit' AS col_b, CASE WHEN regr_count(c12, c3) >= 2 AND regr_sxx(c12, c3) > 0 AND regr_syy(c12, c3) > 0 THEN regr_sxy(c12, c3) / sqrt(regr_sxx(c12, c3) * regr_syy(c12, c3)) END AS corr FROM x UNION ALL SELECT 'ActualPrice' AS col_a, 'ProfitMargin' AS col_b, CASE WHEN regr_count(c13, c3) >= 2 AND regr_sxx(c13, c3) > 0 AND regr_syy(c13, c3) > 0 THEN regr_sxy(c13, c3) / sqrt(regr_sxx(c13, c3) * regr_syy(c13, c3)) END AS corr FROM x UNION ALL SELECT 'ActualPrice' AS col_a, 'StockTurnOver' AS col_b, CASE WHEN regr_count(c14, c3) >= 2 AND regr_sxx(c14, c3) > 0 AND regr_syy(c14, c3) > 0 THEN regr_sxy(c14, c3) / sqrt(regr_sxx(c14, c3) * regr_syy(c14, c3)) END AS corr FROM x UNION ALL SELECT 'ActualPrice' AS col_a, 'SalesToPurchaseRatio' AS col_b, CASE WHEN regr_count(c15, c3) >= 2 AND regr_sxx(c15, c3) > 0 AND regr_syy(c15, c3) > 0 THEN regr_sxy(c15, c3) / sqrt(regr_sxx(c15, c3) * regr_syy(c15, c3)) END AS corr FROM x UNION ALL SELECT 'Volume' AS col_a, 'VendorNumber' AS col_b, CASE WHEN regr_count(c0, c4) >= 2 AND regr_sxx(c0, c4) > 0 AND regr_syy(c0, c4) > 0 THEN regr_sxy(c0, c4) / sqrt(regr_sxx(c0, c4) * regr_syy(c0, c4)) END AS corr FROM x UNION ALL SELECT 'Volume' AS col_a, 'Brand' AS col_b, CASE WHEN regr_count(c1, c4) >= 2 AND regr_sxx(c1, c4) > 0 AND regr_syy(c1, c4) > 0 THEN regr_sxy(c1, c4) / sqrt(regr_sxx(c1, c4) * regr_syy(c1, c4)) END AS corr FROM x UNION ALL SELECT 'Volume' AS col_a, 'PurchasePrice' AS col_b, CASE WHEN regr_count(c2, c4) >= 2 AND regr_sxx(c2, c4) > 0 AND regr_syy(c2, c4) > 0 THEN regr_sxy(c2, c4) / sqrt(regr_sxx(c2, c4) * regr_syy(c2, c4)) END AS corr FROM x UNION ALL SELECT 'Volume' AS col_a, 'ActualPrice' AS col_b, CASE WHEN regr_count(c3, c4) >= 2 AND regr_sxx(c3, c4) > 0 AND regr_syy(c3, c4) > 0 THEN regr_sxy(c3, c4) / sqrt(regr_sxx(c3, c4) * regr_syy(c3, c4)) END AS corr FROM x UNION ALL SELECT 'Volume' AS col_a, 'Volume' AS col_b, CASE WHEN count(*) FILTER (WHERE c4 IS NOT NULL) >= 2 AND var_pop(c4) > 0 THEN 1.0 END AS corr FROM x UNION ALL SELECT 'Volume' AS col_a, 'TotalPurchaseQuantity' AS col_b, CASE WHEN regr_count(c5, c4) >= 2 AND regr_sxx(c5, c4) > 0 AND regr_syy(c5, c4) > 0 THEN regr_sxy(c5, c4) / sqrt(regr_sxx(c5, c4) * regr_syy(c5, c4)) END AS corr FROM x UNION ALL SELECT 'Volume' AS col_a, 'TotalPurchaseDollars' AS col_b, CASE WHEN regr_count(c6, c4) >= 2 AND regr_sxx(c6, c4) > 0 AND regr_syy(c6, c4) > 0 THEN regr_sxy(c6, c4) / sqrt(regr_sxx(c6, c4) * regr_syy(c6, c4)) END AS corr FROM x UNION ALL SELECT 'Volume' AS col_a, 'TotalSalesQuantity' AS col_b, CASE WHEN regr_count(c7, c4) >= 2 AND regr_sxx(c7, c4) > 0 AND regr_syy(c7, c4) > 0 THEN regr_sxy(c7, c4) / sqrt(regr_sxx(c7, c4) * regr_syy(c7, c4)) END AS corr FROM x UNION ALL SELECT 'Volume' AS col_a, 'TotalSalesDollars' AS col_b, CASE WHEN regr_count(c8, c4) >= 2 AND regr_sxx(c8, c4) > 0 AND regr_syy(c8, c4) > 0 THEN regr_sxy(c8, c4) / sqrt(regr_sxx(c8, c4) * regr_syy(c8, c4)) END AS corr FROM x UNION ALL SELECT 'Volume' AS col_a, 'TotalExciseTax' AS col_b, CASE WHEN regr_count(c9, c4) >= 2 AND regr_sxx(c9, c4) > 0 AND regr_syy(c9, c4) > 0 THEN regr_sxy(c9, c4) / sqrt(regr_sxx(c9, c4) * regr_syy(c9, c4)) END AS corr FROM x UNION ALL SELECT 'Volume' AS col_a, 'TotalAdditionalCharges' AS col_b, CASE WHEN regr_count(c10, c4) >= 2 AND regr_sxx(c10, c4) > 0 AND regr_syy(c10, c4) > 0 THEN regr_sxy(c10, c4) / sqrt(regr_sxx(c10, c4) * regr_syy(c10, c4)) END AS corr FROM x UNION ALL SELECT 'Volume' AS col_a, 'TotalSalesPrice' AS col_b, CASE WHEN regr_count(c11, c4) >= 2 AND regr_sxx(c11, c4) > 0 AND regr_syy(c11, c4) > 0 THEN regr_sxy(c11, c4) / sqrt(regr_sxx(c11, c4) * regr_syy(c11, c4)) END AS corr FROM x UNION ALL SELECT 'Volume' AS col_a, 'GrossProfit' AS col_b, CASE WHEN regr_count(c12, c4) >= 2 AND regr_sxx(c12, c4) > 0 AND regr_syy(c12, c4) > 0 THEN regr_sxy(c12, c4) / sqrt(regr_sxx(c12, c4) * regr_syy(c12, c4)) END AS corr FROM x UNION ALL SELECT 'Volume' AS col_a, 'ProfitMargin' AS col_b, CASE WHEN regr_count(c13, c4) >= 2 AND regr_sxx(c13, c4) > 0 AND regr_syy(c13, c4) > 0 THEN regr_sxy(c13, c4) / sqrt(regr_sxx(c13, c4) * regr_syy(c13, c4)) END AS corr FROM x UNION ALL SELECT 'Volume' AS col_a, 'StockTurnOver' AS col_b, CASE WHEN regr_count(c14, c4) >= 2 AND regr_sxx(c14, c4) > 0 AND regr_syy(c14, c4) > 0 THEN regr_sxy(c14, c4) / sqrt(regr_sxx(c14, c4) * regr_syy(c14, c4)) END AS corr FROM x UNION ALL SELECT 'Volume' AS col_a, 'SalesToPurchaseRatio' AS col_b, CASE WHEN regr_count(c15, c4) >= 2 AND regr_sxx(c15, c4) > 0 AND regr_syy(c15, c4) > 0 THEN regr_sxy(c15, c4) / sqrt(regr_sxx(c15, c4) * regr_syy(c15, c4)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseQuantity' AS col_a, 'VendorNumber' AS col_b, CASE WHEN regr_count(c0, c5) >= 2 AND regr_sxx(c0, c5) > 0 AND regr_syy(c0, c5) > 0 THEN regr_sxy(c0, c5) / sqrt(regr_sxx(c0, c5) * regr_syy(c0, c5)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseQuantity' AS col_a, 'Brand' AS col_b, CASE WHEN regr_count(c1, c5) >= 2 AND regr_sxx(c1, c5) > 0 AND regr_syy(c1, c5) > 0 THEN regr_sxy(c1, c5) / sqrt(regr_sxx(c1, c5) * regr_syy(c1, c5)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseQuantity' AS col_a, 'PurchasePrice' AS col_b, CASE WHEN regr_count(c2, c5) >= 2 AND regr_sxx(c2, c5) > 0 AND regr_syy(c2, c5) > 0 THEN regr_sxy(c2, c5) / sqrt(regr_sxx(c2, c5) * regr_syy(c2, c5)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseQuantity' AS col_a, 'ActualPrice' AS col_b, CASE WHEN regr_count(c3, c5) >= 2 AND regr_sxx(c3, c5) > 0 AND regr_syy(c3, c5) > 0 THEN regr_sxy(c3, c5) / sqrt(regr_sxx(c3, c5) * regr_syy(c3, c5)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseQuantity' AS col_a, 'Volume' AS col_b, CASE WHEN regr_count(c4, c5) >= 2 AND regr_sxx(c4, c5) > 0 AND regr_syy(c4, c5) > 0 THEN regr_sxy(c4, c5) / sqrt(regr_sxx(c4, c5) * regr_syy(c4, c5)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseQuantity' AS col_a, 'TotalPurchaseQuantity' AS col_b, CASE WHEN count(*) FILTER (WHERE c5 IS NOT NULL) >= 2 AND var_pop(c5) > 0 THEN 1.0 END AS corr FROM x UNION ALL SELECT 'TotalPurchaseQuantity' AS col_a, 'TotalPurchaseDollars' AS col_b, CASE WHEN regr_count(c6, c5) >= 2 AND regr_sxx(c6, c5) > 0 AND regr_syy(c6, c5) > 0 THEN regr_sxy(c6, c5) / sqrt(regr_sxx(c6, c5) * regr_syy(c6, c5)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseQuantity' AS col_a, 'TotalSalesQuantity' AS col_b, CASE WHEN regr_count(c7, c5) >= 2 AND regr_sxx(c7, c5) > 0 AND regr_syy(c7, c5) > 0 THEN regr_sxy(c7, c5) / sqrt(regr_sxx(c7, c5) * regr_syy(c7, c5)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseQuantity' AS col_a, 'TotalSalesDollars' AS col_b, CASE WHEN regr_count(c8, c5) >= 2 AND regr_sxx(c8, c5) > 0 AND regr_syy(c8, c5) > 0 THEN regr_sxy(c8, c5) / sqrt(regr_sxx(c8, c5) * regr_syy(c8, c5)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseQuantity' AS col_a, 'TotalExciseTax' AS col_b, CASE WHEN regr_count(c9, c5) >= 2 AND regr_sxx(c9, c5) > 0 AND regr_syy(c9, c5) > 0 THEN regr_sxy(c9, c5) / sqrt(regr_sxx(c9, c5) * regr_syy(c9, c5)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseQuantity' AS col_a, 'TotalAdditionalCharges' AS col_b, CASE WHEN regr_count(c10, c5) >= 2 AND regr_sxx(c10, c5) > 0 AND regr_syy(c10, c5) > 0 THEN regr_sxy(c10, c5) / sqrt(regr_sxx(c10, c5) * regr_syy(c10, c5)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseQuantity' AS col_a, 'TotalSalesPrice' AS col_b, CASE WHEN regr_count(c11, c5) >= 2 AND regr_sxx(c11, c5) > 0 AND regr_syy(c11, c5) > 0 THEN regr_sxy(c11, c5) / sqrt(regr_sxx(c11, c5) * regr_syy(c11, c5)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseQuantity' AS col_a, 'GrossProfit' AS col_b, CASE WHEN regr_count(c12, c5) >= 2 AND regr_sxx(c12, c5) > 0 AND regr_syy(c12, c5) > 0 THEN regr_sxy(c12, c5) / sqrt(regr_sxx(c12, c5) * regr_syy(c12, c5)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseQuantity' AS col_a, 'ProfitMargin' AS col_b, CASE WHEN regr_count(c13, c5) >= 2 AND regr_sxx(c13, c5) > 0 AND regr_syy(c13, c5) > 0 THEN regr_sxy(c13, c5) / sqrt(regr_sxx(c13, c5) * regr_syy(c13, c5)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseQuantity' AS col_a, 'StockTurnOver' AS col_b, CASE WHEN regr_count(c14, c5) >= 2 AND regr_sxx(c14, c5) > 0 AND regr_syy(c14, c5) > 0 THEN regr_sxy(c14, c5) / sqrt(regr_sxx(c14, c5) * regr_syy(c14, c5)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseQuantity' AS col_a, 'SalesToPurchaseRatio' AS col_b, CASE WHEN regr_count(c15, c5) >= 2 AND regr_sxx(c15, c5) > 0 AND regr_syy(c15, c5) > 0 THEN regr_sxy(c15, c5) / sqrt(regr_sxx(c15, c5) * regr_syy(c15, c5)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseDollars' AS col_a, 'VendorNumber' AS col_b, CASE WHEN regr_count(c0, c6) >= 2 AND regr_sxx(c0, c6) > 0 AND regr_syy(c0, c6) > 0 THEN regr_sxy(c0, c6) / sqrt(regr_sxx(c0, c6) * regr_syy(c0, c6)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseDollars' AS col_a, 'Brand' AS col_b, CASE WHEN regr_count(c1, c6) >= 2 AND regr_sxx(c1, c6) > 0 AND regr_syy(c1, c6) > 0 THEN regr_sxy(c1, c6) / sqrt(regr_sxx(c1, c6) * regr_syy(c1, c6)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseDollars' AS col_a, 'PurchasePrice' AS col_b, CASE WHEN regr_count(c2, c6) >= 2 AND regr_sxx(c2, c6) > 0 AND regr_syy(c2, c6) > 0 THEN regr_sxy(c2, c6) / sqrt(regr_sxx(c2, c6) * regr_syy(c2, c6)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseDollars' AS col_a, 'ActualPrice' AS col_b, CASE WHEN regr_count(c3, c6) >= 2 AND regr_sxx(c3, c6) > 0 AND regr_syy(c3, c6) > 0 THEN regr_sxy(c3, c6) / sqrt(regr_sxx(c3, c6) * regr_syy(c3, c6)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseDollars' AS col_a, 'Volume' AS col_b, CASE WHEN regr_count(c4, c6) >= 2 AND regr_sxx(c4, c6) > 0 AND regr_syy(c4, c6) > 0 THEN regr_sxy(c4, c6) / sqrt(regr_sxx(c4, c6) * regr_syy(c4, c6)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseDollars' AS col_a, 'TotalPurchaseQuantity' AS col_b, CASE WHEN regr_count(c5, c6) >= 2 AND regr_sxx(c5, c6) > 0 AND regr_syy(c5, c6) > 0 THEN regr_sxy(c5, c6) / sqrt(regr_sxx(c5, c6) * regr_syy(c5, c6)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseDollars' AS col_a, 'TotalPurchaseDollars' AS col_b, CASE WHEN count(*) FILTER (WHERE c6 IS NOT NULL) >= 2 AND var_pop(c6) > 0 THEN 1.0 END AS corr FROM x UNION ALL SELECT 'TotalPurchaseDollars' AS col_a, 'TotalSalesQuantity' AS col_b, CASE WHEN regr_count(c7, c6) >= 2 AND regr_sxx(c7, c6) > 0 AND regr_syy(c7, c6) > 0 THEN regr_sxy(c7, c6) / sqrt(regr_sxx(c7, c6) * regr_syy(c7, c6)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseDollars' AS col_a, 'TotalSalesDollars' AS col_b, CASE WHEN regr_count(c8, c6) >= 2 AND regr_sxx(c8, c6) > 0 AND regr_syy(c8, c6) > 0 THEN regr_sxy(c8, c6) / sqrt(regr_sxx(c8, c6) * regr_syy(c8, c6)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseDollars' AS col_a, 'TotalExciseTax' AS col_b, CASE WHEN regr_count(c9, c6) >= 2 AND regr_sxx(c9, c6) > 0 AND regr_syy(c9, c6) > 0 THEN regr_sxy(c9, c6) / sqrt(regr_sxx(c9, c6) * regr_syy(c9, c6)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseDollars' AS col_a, 'TotalAdditionalCharges' AS col_b, CASE WHEN regr_count(c10, c6) >= 2 AND regr_sxx(c10, c6) > 0 AND regr_syy(c10, c6) > 0 THEN regr_sxy(c10, c6) / sqrt(regr_sxx(c10, c6) * regr_syy(c10, c6)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseDollars' AS col_a, 'TotalSalesPrice' AS col_b, CASE WHEN regr_count(c11, c6) >= 2 AND regr_sxx(c11, c6) > 0 AND regr_syy(c11, c6) > 0 THEN regr_sxy(c11, c6) / sqrt(regr_sxx(c11, c6) * regr_syy(c11, c6)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseDollars' AS col_a, 'GrossProfit' AS col_b, CASE WHEN regr_count(c12, c6) >= 2 AND regr_sxx(c12, c6) > 0 AND regr_syy(c12, c6) > 0 THEN regr_sxy(c12, c6) / sqrt(regr_sxx(c12, c6) * regr_syy(c12, c6)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseDollars' AS col_a, 'ProfitMargin' AS col_b, CASE WHEN regr_count(c13, c6) >= 2 AND regr_sxx(c13, c6) > 0 AND regr_syy(c13, c6) > 0 THEN regr_sxy(c13, c6) / sqrt(regr_sxx(c13, c6) * regr_syy(c13, c6)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseDollars' AS col_a, 'StockTurnOver' AS col_b, CASE WHEN regr_count(c14, c6) >= 2 AND regr_sxx(c14, c6) > 0 AND regr_syy(c14, c6) > 0 THEN regr_sxy(c14, c6) / sqrt(regr_sxx(c14, c6) * regr_syy(c14, c6)) END AS corr FROM x UNION ALL SELECT 'TotalPurchaseDollars' AS col_a, 'SalesToPurchaseRatio' AS col_b, CASE WHEN regr_count(c15, c6) >= 2 AND regr_sxx(c15, c6) > 0 AND regr_syy(c15, c6) > 0 THEN regr_sxy(c15, c6) / sqrt(regr_sxx(c15, c6) * regr_syy(c15, c6)) END AS corr FROM x UNION ALL SELECT 'TotalSalesQuantity' AS col_a, 'VendorNumber' AS col_b, CASE WHEN regr_count(c0, c7) >= 2 AND regr_sxx(c0, c7) > 0 AND regr_syy(c0, c7) > 0 THEN regr_sxy(c0, c7) / sqrt(regr_sxx(c0, c7) * regr_syy(c0, c7)) END AS corr FROM x UNION ALL SELECT 'TotalSalesQuantity' AS col_a, 'Brand' AS col_b, CASE WHEN regr_count(c1, c7) >= 2 AND regr_sxx(c1, c7) > 0 AND regr_syy(c1, c7) > 0 THEN regr_sxy(c1, c7) / sqrt(regr_sxx(c1, c7) * regr_syy(c1, c7)) END AS corr FROM x UNION ALL SELECT 'TotalSalesQuantity' AS col_a, 'PurchasePrice' AS col_b, CASE WHEN regr_count(c2, c7) >= 2 AND regr_sxx(c2, c7) > 0 AND regr_syy(c2, c7) > 0 THEN regr_sxy(c2, c7) / sqrt(regr_sxx(c2, c7) * regr_syy(c2, c7)) END AS corr FROM x UNION ALL SELECT 'TotalSalesQuantity' AS col_a, 'ActualPrice' AS col_b, CASE WHEN regr_count(c3, c7) >= 2 AND regr_sxx(c3, c7) > 0 AND regr_syy(c3, c7) > 0 THEN regr_sxy(c3, c7) / sqrt(regr_sxx(c3, c7) * regr_syy(c3, c7)) END AS corr FROM x UNION ALL SELECT 'TotalSalesQuantity' AS col_a, 'Volume' AS col_b, CASE WHEN regr_count(c4, c7) >= 2 AND regr_sxx(c4, c7) > 0 AND regr_syy(c4, c7) > 0 THEN regr_sxy(c4, c7) / sqrt(regr_sxx(c4, c7) * regr_syy(c4, c7)) END AS corr FROM x UNION ALL SELECT 'TotalSalesQuantity' AS col_a, 'TotalPurchaseQuantity' AS col_b, CASE WHEN regr_count(c5, c7) >= 2 AND regr_sxx(c5, c7) > 0 AND regr_syy(c5, c7) > 0 THEN regr_sxy(c5, c7) / sqrt(regr_sxx(c5, c7) * regr_syy(c5, c7)) END AS corr FROM x UNION ALL SELECT 'TotalSalesQuantity' AS col_a, 'TotalPurchaseDollars' AS col_b, CASE WHEN regr_count(c6, c7) >= 2 AND regr_sxx(c6, c7) > 0 AND regr_syy(c6, c7) > 0 THEN regr_sxy(c6, c7) / sqrt(regr_sxx(c6, c7) * regr_syy(c6, c7)) END AS corr FROM x UNION ALL SELECT 'TotalSalesQuantity' AS col_a, 'TotalSalesQuantity' AS col_b, CASE WHEN count(*) FILTER (WHERE c7 IS NOT NULL) >= 2 AND var_pop(c7) > 0 THEN 1.0 END AS corr FROM x UNION ALL SELECT 'TotalSalesQuantity' AS col_a, 'TotalSalesDollars' AS col_b, CASE WHEN regr_count(c8, c7) >= 2 AND regr_sxx(c8, c7) > 0 AND regr_syy(c8, c7) > 0 THEN regr_sxy(c8, c7) / sqrt(regr_sxx(c8, c7) * regr_syy(c8, c7)) END AS corr FROM x UNION ALL SELECT 'TotalSalesQuantity' AS col_a, 'TotalExciseTax' AS col_b, CASE WHEN regr_count(c9, c7) >= 2 AND regr_sxx(c9, c7) > 0 AND regr_syy(c9, c7) > 0 THEN regr_sxy(c9, c7) / sqrt(regr_sxx(c9, c7) * regr_syy(c9, c7)) END AS corr FROM x UNION ALL SELECT 'TotalSalesQuantity' AS col_a, 'TotalAdditionalCharges' AS col_b, CASE WHEN regr_count(c10, c7) >= 2 AND regr_sxx(c10, c7) > 0 AND regr_syy(c10, c7) > 0 THEN regr_sxy(c10, c7) / sqrt(regr_sxx(c10, c7) * regr_syy(c10, c7)) END AS corr FROM x UNION ALL SELECT 'TotalSalesQuantity' AS col_a, 'TotalSalesPrice' AS col_b, CASE WHEN regr_count(c11, c7) >= 2 AND regr_sxx(c11, c7) > 0 AND regr_syy(c11, c7) > 0 THEN regr_sxy(c11, c7) / sqrt(regr_sxx(c11, c7) * regr_syy(c11, c7)) END AS corr FROM x UNION ALL SELECT 'TotalSalesQuantity' AS col_a, 'GrossProfit' AS col_b, CASE WHEN regr_count(c12, c7) >= 2 AND regr_sxx(c12, c7) > 0 AND regr_syy(c12, c7) > 0 THEN regr_sxy(c12, c7) / sqrt(regr_sxx(c12, c7) * regr_syy(c12, c7)) END AS corr FROM x UNION ALL SELECT 'TotalSalesQuantity' AS col_a, 'ProfitMargin' AS col_b, CASE WHEN regr_count(c13, c7) >= 2 AND regr_sxx(c13, c7) > 0 AND regr_syy(c13, c7) > 0 THEN regr_sxy(c13, c7) / sqrt(regr_sxx(c13, c7) * regr_syy(c13, c7)) END AS corr FROM x UNION ALL SELECT 'TotalSalesQuantity' AS col_a, 'StockTurnOver' AS col_b, CASE WHEN regr_count(c14, c7) >= 2 AND regr_sxx(c14, c7) > 0 AND regr_syy(c14, c7) > 0 THEN regr_sxy(c14, c7) / sqrt(regr_sxx(c14, c7) * regr_syy(c14, c7)) END AS corr FROM x UNION ALL SELECT 'TotalSalesQuantity' AS col_a, 'SalesToPurchaseRatio' AS col_b, CASE WHEN regr_count(c15, c7) >= 2 AND regr_sxx(c15, c7) > 0 AND regr_syy(c15, c7) > 0 THEN regr_sxy(c15, c7) / sqrt(regr_sxx(c15, c7) * regr_syy(c15, c7)) END AS corr FROM x UNION ALL SELECT 'TotalSalesDollars' AS col_a, 'VendorNumber' AS col_b, CASE WHEN regr_count(c0, c8) >= 2 AND regr_sxx(c0, c8) > 0 AND regr_syy(c0, c8) > 0 THEN regr_sxy(c0, c8) / sqrt(regr_sxx(c0, c8) * regr_syy(c0, c8)) END AS corr FROM x UNION ALL SELECT 'TotalSalesDollars' AS col_a, 'Brand' AS col_b, CASE WHEN regr_count(c1, c8) >= 2 AND regr_sxx(c1, c8) > 0 AND regr_syy(c1, c8) > 0 THEN regr_sxy(c1, c8) / sqrt(regr_sxx(c1, c8) * regr_syy(c1, c8)) END AS corr FROM x UNION ALL SELECT 'TotalSalesDollars' AS col_a, 'PurchasePrice' AS col_b, CASE WHEN regr_count(c2, c8) >= 2 AND regr_sxx(c2, c8) > 0 AND regr_syy(c2, c8) > 0 THEN regr_sxy(c2, c8) / sqrt(regr_sxx(c2, c8) * regr_syy(c2, c8)) END AS corr FROM x UNION ALL SELECT 'TotalSalesDollars' AS col_a, 'ActualPrice' AS col_b, CASE WHEN regr_count(c3, c8) >= 2 AND regr_sxx(c3, c8) > 0 AND regr_syy(c3, c8) > 0 THEN regr_sxy(c3, c8) / sqrt(regr_sxx(c3, c8) * regr_syy(c3, c8)) END AS corr FROM x UNION ALL SELECT 'TotalSalesDollars' AS col_a, 'Volume' AS col_b, CASE WHEN regr_count(c4, c8) >= 2 AND regr_sxx(c4, c8) > 0 AND regr_syy(c4, c8) > 0 THEN regr_sxy(c4, c8) / sqrt(regr_sxx(c4, c8) * regr_syy(c4, c8)) END AS corr FROM x UNION ALL SELECT 'TotalSalesDollars' AS col_a, 'TotalPurchaseQuantity' AS col_b, CASE WHEN regr_count(c5, c8) >= 2 AND regr_sxx(c5, c8) > 0 AND regr_syy(c5, c8) > 0 THEN regr_sxy(c5, c8) / sqrt(regr_sxx(c5, c8) * regr_syy(c5, c8)) END AS corr FROM x UNION ALL SELECT 'TotalSalesDollars' AS col_a, 'TotalPurchaseDollars' AS col_b, CASE WHEN regr_count(c6, c8) >= 2 AND regr_sxx(c6, c8) > 0 AND regr_syy(c6, c8) > 0 THEN regr_sxy(c6, c8) / sqrt(regr_sxx(c6, c8) * regr_syy(c6, c8)) END AS corr FROM x UNION ALL SELECT 'TotalSalesDollars' AS col_a, 'TotalSalesQuantity' AS col_b, CASE WHEN regr_count(c7, c8) >= 2 AND regr_sxx(c7, c8) > 0 AND regr_syy(c7, c8) > 0 THEN regr_sxy(c7, c8) / sqrt(regr_sxx(c7, c8) * regr_syy(c7, c8)) END AS corr FROM x UNION ALL SELECT 'TotalSalesDollars' AS col_a, 'TotalSalesDollars' AS col_b, CASE WHEN count(*) FILTER (WHERE c8 IS NOT NULL) >= 2 AND var_pop(c8) > 0 THEN 1.0 END AS corr FROM x UNION ALL SELECT 'TotalSalesDollars' AS col_a, 'TotalExciseTax' AS col_b, CASE WHEN regr_count(c9, c8) >= 2 AND regr_sxx(c9, c8) > 0 AND regr_syy(c9, c8) > 0 THEN regr_sxy(c9, c8) / sqrt(regr_sxx(c9, c8) * regr_syy(c9, c8)) END AS corr FROM x UNION ALL SELECT 'TotalSalesDollars' AS col_a, 'TotalAdditionalCharges' AS col_b, CASE WHEN regr_count(c10, c8) >= 2 AND regr_sxx(c10, c8) > 0 AND regr_syy(c10, c8) > 0 THEN regr_sxy(c10, c8) / sqrt(regr_sxx(c10, c8) * regr_syy(c10, c8)) END AS corr FROM x UNION ALL SELECT 'TotalSalesDollars' AS col_a, 'TotalSalesPrice' AS col_b, CASE WHEN regr_count(c11, c8) >= 2 AND regr_sxx(c11, c8) > 0 AND regr_syy(c11, c8) > 0 THEN regr_sxy(c11, c8) / sqrt(regr_sxx(c11, c8) * regr_syy(c11, c8)) END AS corr FROM x UNION ALL SELECT 'TotalSalesDollars' AS col_a, 'GrossProfit' AS col_b, CASE WHEN regr_count(c12, c8) >= 2 AND regr_sxx(c12, c8) > 0 AND regr_syy(c12, c8) > 0 THEN regr_sxy(c12, c8) / sqrt(regr_sxx(c12, c8) * regr_syy(c12, c8)) END AS corr FROM x UNION ALL SELECT 'TotalSalesDollars' AS col_a, 'ProfitMargin' AS col_b, CASE WHEN regr_count(c13, c8) >= 2 AND regr_sxx(c13, c8) > 0 AND regr_syy(c13, c8) > 0 THEN regr_sxy(c13, c8) / sqrt(regr_sxx(c13, c8) * regr_syy(c13, c8)) END AS corr FROM x UNION ALL SELECT 'TotalSalesDollars' AS col_a, 'StockTurnOver' AS col_b, CASE WHEN regr_count(c14, c8) >= 2 AND regr_sxx(c14, c8) > 0 AND regr_syy(c14, c8) > 0 THEN regr_sxy(c14, c8) / sqrt(regr_sxx(c14, c8) * regr_syy(c14, c8)) END AS corr FROM x UNION ALL SELECT 'TotalSalesDollars' AS col_a, 'SalesToPurchaseRatio' AS col_b, CASE WHEN regr_count(c15, c8) >= 2 AND regr_sxx(c15, c8) > 0 AND regr_syy(c15, c8) > 0 THEN regr_sxy(c15, c8) / sqrt(regr_sxx(c15, c8) * regr_syy(c15, c8)) END AS corr FROM x UNION ALL SELECT 'TotalExciseTax' AS col_a, 'VendorNumber' AS col_b, CASE WHEN regr_count(c0, c9) >= 2 AND regr_sxx(c0, c9) > 0 AND regr_syy(c0, c9) > 0 THEN regr_sxy(c0, c9) / sqrt(regr_sxx(c0, c9) * regr_syy(c0, c9)) END AS corr FROM x UNION ALL SELECT 'TotalExciseTax' AS col_a, 'Brand' AS col_b, CASE WHEN regr_count(c1, c9) >= 2 AND regr_sxx(c1, c9) > 0 AND regr_syy(c1, c9) > 0 THEN regr_sxy(c1, c9) / sqrt(regr_sxx(c1, c9) * regr_syy(c1, c9)) END AS corr FROM x UNION ALL SELECT 'TotalExciseTax' AS col_a, 'PurchasePrice' AS col_b, CASE WHEN regr_count(c2, c9) >= 2 AND regr_sxx(c2, c9) > 0 AND regr_syy(c2, c9) > 0 THEN regr_sxy(c2, c9) / sqrt(regr_sxx(c2, c9) * regr_syy(c2, c9)) END AS corr FROM x UNION ALL SELECT 'TotalExciseTax' AS col_a, 'ActualPrice' AS col_b, CASE WHEN regr_count(c3, c9) >= 2 AND regr_sxx(c3, c9) > 0 AND regr_syy(c3, c9) > 0 THEN regr_sxy(c3, c9) / sqrt(regr_sxx(c3, c9) * regr_syy(c3, c9)) END AS corr FROM x UNION ALL SELECT 'TotalExciseTax' AS col_a, 'Volume' AS col_b, CASE WHEN regr_count(c4, c9) >= 2 AND regr_sxx(c4, c9) > 0 AND regr_syy(c4, c9) > 0 THEN regr_sxy(c4, c9) / sqrt(regr_sxx(c4, c9) * regr_syy(c4, c9)) END AS corr FROM x UNION ALL SELECT 'TotalExciseTax' AS col_a, 'TotalPurchaseQuantity' AS col_b, CASE WHEN regr_count(c5, c9) >= 2 AND regr_sxx(c5, c9) > 0 AND regr_syy(c5, c9) > 0 THEN regr_sxy(c5, c9) / sqrt(regr_sxx(c5, c9) * regr_syy(c5, c9)) END AS corr FROM x UNION ALL SELECT 'TotalExciseTax' AS col_a, 'TotalPurchaseDollars' AS col_b, CASE WHEN regr_count(c6, c9) >= 2 AND regr_sxx(c6, c9) > 0 AND regr_syy(c6, c9) > 0 THEN regr_sxy(c6, c9) / sqrt(regr_sxx(c6, c9) * regr_syy(c6, c9)) END AS corr FROM x UNION ALL SELECT 'TotalExciseTax' AS col_a, 'TotalSalesQuantity' AS col_b, CASE WHEN regr_count(c7, c9) >= 2 AND regr_sxx(c7, c9) > 0 AND regr_syy(c7, c9) > 0 THEN regr_sxy(c7, c9) / sqrt(regr_sxx(c7, c9) * regr_syy(c7, c9)) END AS corr FROM x UNION ALL SELECT 'TotalExciseTax' AS col_a, 'TotalSalesDollars' AS col_b, CASE WHEN regr_count(c8, c9) >= 2 AND regr_sxx(c8, c9) > 0 AND regr_syy(c8, c9) > 0 THEN regr_sxy(c8, c9) / sqrt(regr_sxx(c8, c9) * regr_syy(c8, c9)) END AS corr FROM x UNION ALL SELECT 'TotalExciseTax' AS col_a, 'TotalExciseTax' AS col_b, CASE WHEN count(*) FILTER (WHERE c9 IS NOT NULL) >= 2 AND var_pop(c9) > 0 THEN 1.0 END AS corr FROM x UNION ALL SELECT 'TotalExciseTax' AS col_a, 'TotalAdditionalCharges' AS col_b, CASE WHEN regr_count(c10, c9) >= 2 AND regr_sxx(c10, c9) > 0 AND regr_syy(c10, c9) > 0 THEN regr_sxy(c10, c9) / sqrt(regr_sxx(c10, c9) * regr_syy(c10, c9)) END AS corr FROM x UNION ALL SELECT 'TotalExciseTax' AS col_a, 'TotalSalesPrice' AS col_b, CASE WHEN regr_count(c11, c9) >= 2 AND regr_sxx(c11, c9) > 0 AND regr_syy(c11, c9) > 0 THEN regr_sxy(c11, c9) / sqrt(regr_sxx(c11, c9) * regr_syy(c11, c9)) END AS corr FROM x UNION ALL SELECT 'TotalExciseTax' AS col_a, 'GrossProfit' AS col_b, CASE WHEN regr_count(c12, c9) >= 2 AND regr_sxx(c12, c9) > 0 AND regr_syy(c12, c9) > 0 THEN regr_sxy(c12, c9) / sqrt(regr_sxx(c12, c9) * regr_syy(c12, c9)) END AS corr FROM x UNION ALL SELECT 'TotalExciseTax' AS col_a, 'ProfitMargin' AS col_b, CASE WHEN regr_count(c13, c9) >= 2 AND regr_sxx(c13, c9) > 0 AND regr_syy(c13, c9) > 0 THEN regr_sxy(c13, c9) / sqrt(regr_sxx(c13, c9) * regr_syy(c13, c9)) END AS corr FROM x UNION ALL SELECT 'TotalExciseTax' AS col_a, 'StockTurnOver' AS col_b, CASE WHEN regr_count(c14, c9) >= 2 AND regr_sxx(c14, c9) > 0 AND regr_syy(c14, c9) > 0 THEN regr_sxy(c14, c9) / sqrt(regr_sxx(c14, c9) * regr_syy(c14, c9)) END AS corr FROM x UNION ALL SELECT 'TotalExciseTax' AS col_a, 'SalesToPurchaseRatio' AS col_b, CASE WHEN regr_count(c15, c9) >= 2 AND regr_sxx(c15, c9) > 0 AND regr_syy(c15, c9) > 0 THEN regr_sxy(c15, c9) / sqrt(regr_sxx(c15, c9) * regr_syy(c15, c9)) END AS corr FROM x UNION ALL SELECT 'TotalAdditionalCharges' AS col_a, 'VendorNumber' AS col_b, CASE WHEN regr_count(c0, c10) >= 2 AND regr_sxx(c0, c10) > 0 AND regr_syy(c0, c10) > 0 THEN regr_sxy(c0, c10) / sqrt(regr_sxx(c0, c10) * regr_syy(c0, c10)) END AS corr FROM x UNION ALL SELECT 'TotalAdditionalCharges' AS col_a, 'Brand' AS col_b, CASE WHEN regr_count(c1, c10) >= 2 AND regr_sxx(c1, c10) > 0 AND regr_syy(c1, c10) > 0 THEN regr_sxy(c1, c10) / sqrt(regr_sxx(c1, c10) * regr_syy(c1, c10)) END AS corr FROM x UNION ALL SELECT 'TotalAdditionalCharges' AS col_a, 'PurchasePrice' AS col_b, CASE WHEN regr_count(c2, c10) >= 2 AND regr_sxx(c2, c10) > 0 AND regr_syy(c2, c10) > 0 THEN regr_sxy(c2, c10) / sqrt(regr_sxx(c2, c10) * regr_syy(c2, c10)) END AS corr FROM x UNION ALL SELECT 'TotalAdditionalCharges' AS col_a, 'ActualPrice' AS col_b, CASE WHEN regr_count(c3, c10) >= 2 AND regr_sxx(c3, c10) > 0 AND regr_syy(c3, c10) > 0 THEN regr_sxy(c3, c10) / sqrt(regr_sxx(c3, c10) * regr_syy(c3, c10)) END AS corr FROM x UNION ALL SELECT 'TotalAdditionalCharges' AS col_a, 'Volume' AS col_b, CASE WHEN regr_count(c4, c10) >= 2 AND regr_sxx(c4, c10) > 0 AND regr_syy(c4, c10) > 0 THEN regr_sxy(c4, c10) / sqrt(regr_sxx(c4, c10) * regr_syy(c4, c10)) END AS corr FROM x UNION ALL SELECT 'TotalAdditionalCharges' AS col_a, 'TotalPurchaseQuantity' AS col_b, CASE WHEN regr_count(c5, c10) >= 2 AND regr_sxx(c5, c10) > 0 AND regr_syy(c5, c10) > 0 THEN regr_sxy(c5, c10) / sqrt(regr_sxx(c5, c10) * regr_syy(c5, c10)) END AS corr FROM x UNION ALL SELECT 'TotalAdditionalCharges' AS col_a, 'TotalPurchaseDollars' AS col_b, CASE WHEN regr_count(c6, c10) >= 2 AND regr_sxx(c6, c10) > 0 AND regr_syy(c6, c10) > 0 THEN regr_sxy(c6, c10) / sqrt(regr_sxx(c6, c10) * regr_syy(c6, c10)) END AS corr FROM x UNION ALL SELECT 'TotalAdditionalCharges' AS col_a, 'TotalSalesQuantity' AS col_b, CASE WHEN regr_count(c7, c10) >= 2 AND regr_sxx(c7, c10) > 0 AND regr_syy(c7, c10) > 0 THEN regr_sxy(c7, c10) / sqrt(regr_sxx(c7, c10) * regr_syy(c7, c10)) END AS corr FROM x UNION ALL SELECT 'TotalAdditionalCharges' AS col_a, 'TotalSalesDollars' AS col_b, CASE WHEN regr_count(c8, c10) >= 2 AND regr_sxx(c8, c10) > 0 AND regr_syy(c8, c10) > 0 THEN regr_sxy(c8, c10) / sqrt(regr_sxx(c8, c10) * regr_syy(c8, c10)) END AS corr FROM x UNION ALL SELECT 'TotalAdditionalCharges' AS col_a, 'TotalExciseTax' AS col_b, CASE WHEN regr_count(c9, c10) >= 2 AND regr_sxx(c9, c10) > 0 AND regr_syy(c9, c10) > 0 THEN regr_sxy(c9, c10) / sqrt(regr_sxx(c9, c10) * regr_syy(c9, c10)) END AS corr FROM x UNION ALL SELECT 'TotalAdditionalCharges' AS col_a, 'TotalAdditionalCharges' AS col_b, CASE WHEN count(*) FILTER (WHERE c10 IS NOT NULL) >= 2 AND var_pop(c10) > 0 THEN 1.0 END AS corr FROM x UNION ALL SELECT 'TotalAdditionalCharges' AS col_a, 'TotalSalesPrice' AS col_b, CASE WHEN regr_count(c11, c10) >= 2 AND regr_sxx(c11, c10) > 0 AND regr_syy(c11, c10) > 0 THEN regr_sxy(c11, c10) / sqrt(regr_sxx(c11, c10) * regr_syy(c11, c10)) END AS corr FROM x UNION ALL SELECT 'TotalAdditionalCharges' AS col_a, 'GrossProfit' AS col_b, CASE WHEN regr_count(c12, c10) >= 2 AND regr_sxx(c12, c10) > 0 AND regr_syy(c12, c10) > 0 THEN regr_sxy(c12, c10) / sqrt(regr_sxx(c12, c10) * regr_syy(c12, c10)) END AS corr FROM x UNION ALL SELECT 'TotalAdditionalCharges' AS col_a, 'ProfitMargin' AS col_b, CASE WHEN regr_count(c13, c10) >= 2 AND regr_sxx(c13, c10) > 0 AND regr_syy(c13, c10) > 0 THEN regr_sxy(c13, c10) / sqrt(regr_sxx(c13, c10) * regr_syy(c13, c10)) END AS corr FROM x UNION ALL SELECT 'TotalAdditionalCharges' AS col_a, 'StockTurnOver' AS col_b, CASE WHEN regr_count(c14, c10) >= 2 AND regr_sxx(c14, c10) > 0 AND regr_syy(c14, c10) > 0 THEN regr_sxy(c14, c10) / sqrt(regr_sxx(c14, c10) * regr_syy(c14, c10)) END AS corr FROM x UNION ALL SELECT 'TotalAdditionalCharges' AS col_a, 'SalesToPurchaseRatio' AS col_b, CASE WHEN regr_count(c15, c10) >= 2 AND regr_sxx(c15, c10) > 0 AND regr_syy(c15, c10) > 0 THEN regr_sxy(c15, c10) / sqrt(regr_sxx(c15, c10) * regr_syy(c15, c10)) END AS corr FROM x UNION ALL SELECT 'TotalSalesPrice' AS col_a, 'VendorNumber' AS col_b, CASE WHEN regr_count(c0, c11) >= 2 AND regr_sxx(c0, c11) > 0 AND regr_syy(c0, c11) > 0 THEN regr_sxy(c0, c11) / sqrt(regr_sxx(c0, c11) * regr_syy(c0, c11)) END AS corr FROM x UNION ALL SELECT 'TotalSalesPrice' AS col_a, 'Brand' AS col_b, CASE WHEN regr_count(c1, c11) >= 2 AND regr_sxx(c1, c11) > 0 AND regr_syy(c1, c11) > 0 THEN regr_sxy(c1, c11) / sqrt(regr_sxx(c1, c11) * regr_syy(c1, c11)) END AS corr FROM x UNION ALL SELECT 'TotalSalesPrice' AS col_a, 'PurchasePrice' AS col_b, CASE WHEN regr_count(c2, c11) >= 2 AND regr_sxx(c2, c11) > 0 AND regr_syy(c2, c11) > 0 THEN regr_sxy(c2, c11) / sqrt(regr_sxx(c2, c11) * regr_syy(c2, c11)) END AS corr FROM x UNION ALL SELECT 'TotalSalesPrice' AS col_a, 'ActualPrice' AS col_b, CASE WHEN regr_count(c3, c11) >= 2 AND regr_sxx(c3, c11) > 0 AND regr_syy(c3, c11) > 0 THEN regr_sxy(c3, c11) / sqrt(regr_sxx(c3, c11) * regr_syy(c3, c11)) END AS corr FROM x UNION ALL SELECT 'TotalSalesPrice' AS col_a, 'Volume' AS col_b, CASE WHEN regr_count(c4, c11) >= 2 AND regr_sxx(c4, c11) > 0 AND regr_syy(c4, c11) > 0 THEN regr_sxy(c4, c11) / sqrt(regr_sxx(c4, c11) * regr_syy(c4, c11)) END AS corr FROM x UNION ALL SELECT 'TotalSalesPrice' AS col_a, 'TotalPurchaseQuantity' AS col_b, CASE WHEN regr_count(c5, c11) >= 2 AND regr_sxx(c5, c11) > 0 AND regr_syy(c5, c11) > 0 THEN regr_sxy(c5, c11) / sqrt(regr_sxx(c5, c11) * regr_syy(c5, c11)) END AS corr FROM x UNION ALL SELECT 'TotalSalesPrice' AS col_a, 'TotalPurchaseDollars' AS col_b, CASE WHEN regr_count(c6, c11) >= 2 AND regr_sxx(c6, c11) > 0 AND regr_syy(c6, c11) > 0 THEN regr_sxy(c6, c11) / sqrt(regr_sxx(c6, c11) * regr_syy(c6, c11)) END AS corr FROM x UNION ALL SELECT 'TotalSalesPrice' AS col_a, 'TotalSalesQuantity' AS col_b, CASE WHEN regr_count(c7, c11) >= 2 AND regr_sxx(c7, c11) > 0 AND regr_syy(c7, c11) > 0 THEN regr_sxy(c7, c11) / sqrt(regr_sxx(c7, c11) * regr_syy(c7, c11)) END AS corr FROM x UNION ALL SELECT 'TotalSalesPrice' AS col_a, 'TotalSalesDollars' AS col_b, CASE WHEN regr_count(c8, c11) >= 2 AND regr_sxx(c8, c11) > 0 AND regr_syy(c8, c11) > 0 THEN regr_sxy(c8, c11) / sqrt(regr_sxx(c8, c11) * regr_syy(c8, c11)) END AS corr FROM x UNION ALL SELECT 'TotalSalesPrice' AS col_a, 'TotalExciseTax' AS col_b, CASE WHEN regr_count(c9, c11) >= 2 AND regr_sxx(c9, c11) > 0 AND regr_syy(c9, c11) > 0 THEN regr_sxy(c9, c11) / sqrt(regr_sxx(c9, c11) * regr_syy(c9, c11)) END AS corr FROM x UNION ALL SELECT 'TotalSalesPrice' AS col_a, 'TotalAdditionalCharges' AS col_b, CASE WHEN regr_count(c10, c11) >= 2 AND regr_sxx(c10, c11) > 0 AND regr_syy(c10, c11) > 0 THEN regr_sxy(c10, c11) / sqrt(regr_sxx(c10, c11) * regr_syy(c10, c11)) END AS corr FROM x UNION ALL SELECT 'TotalSalesPrice' AS col_a, 'TotalSalesPrice' AS col_b, CASE WHEN count(*) FILTER (WHERE c11 IS NOT NULL) >= 2 AND var_pop(c11) > 0 THEN 1.0 END AS corr FROM x UNION ALL SELECT 'TotalSalesPrice' AS col_a, 'GrossProfit' AS col_b, CASE WHEN regr_count(c12, c11) >= 2 AND regr_sxx(c12, c11) > 0 AND regr_syy(c12, c11) > 0 THEN regr_sxy(c12, c11) / sqrt(regr_sxx(c12, c11) * regr_syy(c12, c11)) END AS corr FROM x UNION ALL SELECT 'TotalSalesPrice' AS col_a, 'ProfitMargin' AS col_b, CASE WHEN regr_count(c13, c11) >= 2 AND regr_sxx(c13, c11) > 0 AND regr_syy(c13, c11) > 0 THEN regr_sxy(c13, c11) / sqrt(regr_sxx(c13, c11) * regr_syy(c13, c11)) END AS corr FROM x UNION ALL SELECT 'TotalSalesPrice' AS col_a, 'StockTurnOver' AS col_b, CASE WHEN regr_count(c14, c11) >= 2 AND regr_sxx(c14, c11) > 0 AND regr_syy(c14, c11) > 0 THEN regr_sxy(c14, c11) / sqrt(regr_sxx(c14, c11) * regr_syy(c14, c11)) END AS corr FROM x UNION ALL SELECT 'TotalSalesPrice' AS col_a, 'SalesToPurchaseRatio' AS col_b, CASE WHEN regr_count(c15, c11) >= 2 AND regr_sxx(c15, c11) > 0 AND regr_syy(c15, c11) > 0 THEN regr_sxy(c15, c11) / sqrt(regr_sxx(c15, c11) * regr_syy(c15, c11)) END AS corr FROM x UNION ALL SELECT 'GrossProfit' AS col_a, 'VendorNumber' AS col_b, CASE WHEN regr_count(c0, c12) >= 2 AND regr_sxx(c0, c12) > 0 AND regr_syy(c0, c12) > 0 THEN regr_sxy(c0, c12) / sqrt(regr_sxx(c0, c12) * regr_syy(c0, c12)) END AS corr FROM x UNION ALL SELECT 'GrossProfit' AS col_a, 'Brand' AS col_b, CASE WHEN regr_count(c1, c12) >= 2 AND regr_sxx(c1, c12) > 0 AND regr_syy(c1, c12) > 0 THEN regr_sxy(c1, c12) / sqrt(regr_sxx(c1, c12) * regr_syy(c1, c12)) END AS corr FROM x UNION ALL SELECT 'GrossProfit' AS col_a, 'PurchasePrice' AS col_b, CASE WHEN regr_count(c2, c12) >= 2 AND regr_sxx(c2, c12) > 0 AND regr_syy(c2, c12) > 0 THEN regr_sxy(c2, c12) / sqrt(regr_sxx(c2, c12) * regr_syy(c2, c12)) END AS corr FROM x UNION ALL SELECT 'GrossProfit' AS col_a, 'ActualPrice' AS col_b, CASE WHEN regr_count(c3, c12) >= 2 AND regr_sxx(c3, c12) > 0 AND regr_syy(c3, c12) > 0 THEN regr_sxy(c3, c12) / sqrt(regr_sxx(c3, c12) * regr_syy(c3, c12)) END AS corr FROM x UNION ALL SELECT 'GrossProfit' AS col_a, 'Volume' AS col_b, CASE WHEN regr_count(c4, c12) >= 2 AND regr_sxx(c4, c12) > 0 AND regr_syy(c4, c12) > 0 THEN regr_sxy(c4, c12) / sqrt(regr_sxx(c4, c12) * regr_syy(c4, c12)) END AS corr FROM x UNION ALL SELECT 'GrossProfit' AS col_a, 'TotalPurchaseQuantity' AS col_b, CASE WHEN regr_count(c5, c12) >= 2 AND regr_sxx(c5, c12) > 0 AND regr_syy(c5, c12) > 0 THEN regr_sxy(c5, c12) / sqrt(regr_sxx(c5, c12) * regr_syy(c5, c12)) END AS corr FROM x UNION ALL SELECT 'GrossProfit' AS col_a, 'TotalPurchaseDollars' AS col_b, CASE WHEN regr_count(c6, c12) >= 2 AND regr_sxx(c6, c12) > 0 AND regr_syy(c6, c12) > 0 THEN regr_sxy(c6, c12) / sqrt(regr_sxx(c6, c12) * regr_syy(c6, c12)) END AS corr FROM x UNION ALL SELECT 'GrossProfit' AS col_a, 'TotalSalesQuantity' AS col_b, CASE WHEN regr_count(c7, c12) >= 2 AND regr_sxx(c7, c12) > 0 AND regr_syy(c7, c12) > 0 THEN regr_sxy(c7, c12) / sqrt(regr_sxx(c7, c12) * regr_syy(c7, c12)) END AS corr FROM x UNION ALL SELECT 'GrossProfit' AS col_a, 'TotalSalesDollars' AS col_b, CASE WHEN regr_count(c8, c12) >= 2 AND regr_sxx(c8, c12) > 0 AND regr_syy(c8, c12) > 0 THEN regr_sxy(c8, c12) / sqrt(regr_sxx(c8, c12) * regr_syy(c8, c12)) END AS corr FROM x UNION ALL SELECT 'GrossProfit' AS col_a, 'TotalExciseTax' AS col_b, CASE WHEN regr_count(c9, c12) >= 2 AND regr_sxx(c9, c12) > 0 AND regr_syy(c9, c12) > 0 THEN regr_sxy(c9, c12) / sqrt(regr_sxx(c9, c12) * regr_syy(c9, c12)) END AS corr FROM x UNION ALL SELECT 'GrossProfit' AS col_a, 'TotalAdditionalCharges' AS col_b, CASE WHEN regr_count(c10, c12) >= 2 AND regr_sxx(c10, c12) > 0 AND regr_syy(c10, c12) > 0 THEN regr_sxy(c10, c12) / sqrt(regr_sxx(c10, c12) * regr_syy(c10, c12)) END AS corr FROM x UNION ALL SELECT 'GrossProfit' AS col_a, 'TotalSalesPrice' AS col_b, CASE WHEN regr_count(c11, c12) >= 2 AND regr_sxx(c11, c12) > 0 AND regr_syy(c11, c12) > 0 THEN regr_sxy(c11, c12) / sqrt(regr_sxx(c11, c12) * regr_syy(c11, c12)) END AS corr FROM x UNION ALL SELECT 'GrossProfit' AS col_a, 'GrossProfit' AS col_b, CASE WHEN count(*) FILTER (WHERE c12 IS NOT NULL) >= 2 AND var_pop(c12) > 0 THEN 1.0 END AS corr FROM x UNION ALL SELECT 'GrossProfit' AS col_a, 'ProfitMargin' AS col_b, CASE WHEN regr_count(c13, c12) >= 2 AND regr_sxx(c13, c12) > 0 AND regr_syy(c13, c12) > 0 THEN regr_sxy(c13, c12) / sqrt(regr_sxx(c13, c12) * regr_syy(c13, c12)) END AS corr FROM x UNION ALL SELECT 'GrossProfit' AS col_a, 'StockTurnOver' AS col_b, CASE WHEN regr_count(c14, c12) >= 2 AND regr_sxx(c14, c12) > 0 AND regr_syy(c14, c12) > 0 THEN regr_sxy(c14, c12) / sqrt(regr_sxx(c14, c12) * regr_syy(c14, c12)) END AS corr FROM x UNION ALL SELECT 'GrossProfit' AS col_a, 'SalesToPurchaseRatio' AS col_b, CASE WHEN regr_count(c15, c12) >= 2 AND regr_sxx(c15, c12) > 0 AND regr_syy(c15, c12) > 0 THEN regr_sxy(c15, c12) / sqrt(regr_sxx(c15, c12) * regr_syy(c15, c12)) END AS corr FROM x UNION ALL SELECT 'ProfitMargin' AS col_a, 'VendorNumber' AS col_b, CASE WHEN regr_count(c0, c13) >= 2 AND regr_sxx(c0, c13) > 0 AND regr_syy(c0, c13) > 0 THEN regr_sxy(c0, c13) / sqrt(regr_sxx(c0, c13) * regr_syy(c0, c13)) END AS corr FROM x UNION ALL SELECT 'ProfitMargin' AS col_a, 'Brand' AS col_b, CASE WHEN regr_count(c1, c13) >= 2 AND regr_sxx(c1, c13) > 0 AND regr_syy(c1, c13) > 0 THEN regr_sxy(c1, c13) / sqrt(regr_sxx(c1, c13) * regr_syy(c1, c13)) END AS corr FROM x UNION ALL SELECT 'ProfitMargin' AS col_a, 'PurchasePrice' AS col_b, CASE WHEN regr_count(c2, c13) >= 2 AND regr_sxx(c2, c13) > 0 AND regr_syy(c2, c13) > 0 THEN regr_sxy(c2, c13) / sqrt(regr_sxx(c2, c13) * regr_syy(c2, c13)) END AS corr FROM x UNION ALL SELECT 'ProfitMargin' AS col_a, 'ActualPrice' AS col_b, CASE WHEN regr_count(c3, c13) >= 2 AND regr_sxx(c3, c13) > 0 AND regr_syy(c3, c13) > 0 THEN regr_sxy(c3, c13) / sqrt(regr_sxx(c3, c13) * regr_syy(c3, c13)) END AS corr FROM x UNION ALL SELECT 'ProfitMargin' AS col_a, 'Volume' AS col_b, CASE WHEN regr_count(c4, c13) >= 2 AND regr_sxx(c4, c13) > 0 AND regr_syy(c4, c13) > 0 THEN regr_sxy(c4, c13) / sqrt(regr_sxx(c4, c13) * regr_syy(c4, c13)) END AS corr FROM x UNION ALL SELECT 'ProfitMargin' AS col_a, 'TotalPurchaseQuantity' AS col_b, CASE WHEN regr_count(c5, c13) >= 2 AND regr_sxx(c5, c13) > 0 AND regr_syy(c5, c13) > 0 THEN regr_sxy(c5, c13) / sqrt(regr_sxx(c5, c13) * regr_syy(c5, c13)) END AS corr FROM x UNION ALL SELECT 'ProfitMargin' AS col_a, 'TotalPurchaseDollars' AS col_b, CASE WHEN regr_count(c6, c13) >= 2 AND regr_sxx(c6, c13) > 0 AND regr_syy(c6, c13) > 0 THEN regr_sxy(c6, c13) / sqrt(regr_sxx(c6, c13) * regr_syy(c6, c13)) END AS corr FROM x UNION ALL SELECT 'ProfitMargin' AS col_a, 'TotalSalesQuantity' AS col_b, CASE WHEN regr_count(c7, c13) >= 2 AND regr_sxx(c7, c13) > 0 AND regr_syy(c7, c13) > 0 THEN regr_sxy(c7, c13) / sqrt(regr_sxx(c7, c13) * regr_syy(c7, c13)) END AS corr FROM x UNION ALL SELECT 'ProfitMargin' AS col_a, 'TotalSalesDollars' AS col_b, CASE WHEN regr_count(c8, c13) >= 2 AND regr_sxx(c8, c13) > 0 AND regr_syy(c8, c13) > 0 THEN regr_sxy(c8, c13) / sqrt(regr_sxx(c8, c13) * regr_syy(c8, c13)) END AS corr FROM x UNION ALL SELECT 'ProfitMargin' AS col_a, 'TotalExciseTax' AS col_b, CASE WHEN regr_count(c9, c13) >= 2 AND regr_sxx(c9, c13) > 0 AND regr_syy(c9, c13) > 0 THEN regr_sxy(c9, c13) / sqrt(regr_sxx(c9, c13) * regr_syy(c9, c13)) END AS corr FROM x UNION ALL SELECT 'ProfitMargin' AS col_a, 'TotalAdditionalCharges' AS col_b, CASE WHEN regr_count(c10, c13) >= 2 AND regr_sxx(c10, c13) > 0 AND regr_syy(c10, c13) > 0 THEN regr_sxy(c10, c13) / sqrt(regr_sxx(c10, c13) * regr_syy(c10, c13)) END AS corr FROM x UNION ALL SELECT 'ProfitMargin' AS col_a, 'TotalSalesPrice' AS col_b, CASE WHEN regr_count(c11, c13) >= 2 AND regr_sxx(c11, c13) > 0 AND regr_syy(c11, c13) > 0 THEN regr_sxy(c11, c13) / sqrt(regr_sxx(c11, c13) * regr_syy(c11, c13)) END AS corr FROM x UNION ALL SELECT 'ProfitMargin' AS col_a, 'GrossProfit' AS col_b, CASE WHEN regr_count(c12, c13) >= 2 AND regr_sxx(c12, c13) > 0 AND regr_syy(c12, c13) > 0 THEN regr_sxy(c12, c13) / sqrt(regr_sxx(c12, c13) * regr_syy(c12, c13)) END AS corr FROM x UNION ALL SELECT 'ProfitMargin' AS col_a, 'ProfitMargin' AS col_b, CASE WHEN count(*) FILTER (WHERE c13 IS NOT NULL) >= 2 AND var_pop(c13) > 0 THEN 1.0 END AS corr FROM x UNION ALL SELECT 'ProfitMargin' AS col_a, 'StockTurnOver' AS col_b, CASE WHEN regr_count(c14, c13) >= 2 AND regr_sxx(c14, c13) > 0 AND regr_syy(c14, c13) > 0 THEN regr_sxy(c14, c13) / sqrt(regr_sxx(c14, c13) * regr_syy(c14, c13)) END AS corr FROM x UNION ALL SELECT 'ProfitMargin' AS col_a, 'SalesToPurchaseRatio' AS col_b, CASE WHEN regr_count(c15, c13) >= 2 AND regr_sxx(c15, c13) > 0 AND regr_syy(c15, c13) > 0 THEN regr_sxy(c15, c13) / sqrt(regr_sxx(c15, c13) * regr_syy(c15, c13)) END AS corr FROM x UNION ALL SELECT 'StockTurnOver' AS col_a, 'VendorNumber' AS col_b, CASE WHEN regr_count(c0, c14) >= 2 AND regr_sxx(c0, c14) > 0 AND regr_syy(c0, c14) > 0 THEN regr_sxy(c0, c14) / sqrt(regr_sxx(c0, c14) * regr_syy(c0, c14)) END AS corr FROM x UNION ALL SELECT 'StockTurnOver' AS col_a, 'Brand' AS col_b, CASE WHEN regr_count(c1, c14) >= 2 AND regr_sxx(c1, c14) > 0 AND regr_syy(c1, c14) > 0 THEN regr_sxy(c1, c14) / sqrt(regr_sxx(c1, c14) * regr_syy(c1, c14)) END AS corr FROM x UNION ALL SELECT 'StockTurnOver' AS col_a, 'PurchasePrice' AS col_b, CASE WHEN regr_count(c2, c14) >= 2 AND regr_sxx(c2, c14) > 0 AND regr_syy(c2, c14) > 0 THEN regr_sxy(c2, c14) / sqrt(regr_sxx(c2, c14) * regr_syy(c2, c14)) END AS corr FROM x UNION ALL SELECT 'StockTurnOver' AS col_a, 'ActualPrice' AS col_b, CASE WHEN regr_count(c3, c14) >= 2 AND regr_sxx(c3, c14) > 0 AND regr_syy(c3, c14) > 0 THEN regr_sxy(c3, c14) / sqrt(regr_sxx(c3, c14) * regr_syy(c3, c14)) END AS corr FROM x UNION ALL SELECT 'StockTurnOver' AS col_a, 'Volume' AS col_b, CASE WHEN regr_count(c4, c14) >= 2 AND regr_sxx(c4, c14) > 0 AND regr_syy(c4, c14) > 0 THEN regr_sxy(c4, c14) / sqrt(regr_sxx(c4, c14) * regr_syy(c4, c14)) END AS corr FROM x UNION ALL SELECT 'StockTurnOver' AS col_a, 'TotalPurchaseQuantity' AS col_b, CASE WHEN regr_count(c5, c14) >= 2 AND regr_sxx(c5, c14) > 0 AND regr_syy(c5, c14) > 0 THEN regr_sxy(c5, c14) / sqrt(regr_sxx(c5, c14) * regr_syy(c5, c14)) END AS corr FROM x UNION ALL SELECT 'StockTurnOver' AS col_a, 'TotalPurchaseDollars' AS col_b, CASE WHEN regr_count(c6, c14) >= 2 AND regr_sxx(c6, c14) > 0 AND regr_syy(c6, c14) > 0 THEN regr_sxy(c6, c14) / sqrt(regr_sxx(c6, c14) * regr_syy(c6, c14)) END AS corr FROM x UNION ALL SELECT 'StockTurnOver' AS col_a, 'TotalSalesQuantity' AS col_b, CASE WHEN regr_count(c7, c14) >= 2 AND regr_sxx(c7, c14) > 0 AND regr_syy(c7, c14) > 0 THEN regr_sxy(c7, c14) / sqrt(regr_sxx(c7, c14) * regr_syy(c7, c14)) END AS corr FROM x UNION ALL SELECT 'StockTurnOver' AS col_a, 'TotalSalesDollars' AS col_b, CASE WHEN regr_count(c8, c14) >= 2 AND regr_sxx(c8, c14) > 0 AND regr_syy(c8, c14) > 0 THEN regr_sxy(c8, c14) / sqrt(regr_sxx(c8, c14) * regr_syy(c8, c14)) END AS corr FROM x UNION ALL SELECT 'StockTurnOver' AS col_a, 'TotalExciseTax' AS col_b, CASE WHEN regr_count(c9, c14) >= 2 AND regr_sxx(c9, c14) > 0 AND regr_syy(c9, c14) > 0 THEN regr_sxy(c9, c14) / sqrt(regr_sxx(c9, c14) * regr_syy(c9, c14)) END AS corr FROM x UNION ALL SELECT 'StockTurnOver' AS col_a, 'TotalAdditionalCharges' AS col_b, CASE WHEN regr_count(c10, c14) >= 2 AND regr_sxx(c10, c14) > 0 AND regr_syy(c10, c14) > 0 THEN regr_sxy(c10, c14) / sqrt(regr_sxx(c10, c14) * regr_syy(c10, c14)) END AS corr FROM x UNION ALL SELECT 'StockTurnOver' AS col_a, 'TotalSalesPrice' AS col_b, CASE WHEN regr_count(c11, c14) >= 2 AND regr_sxx(c11, c14) > 0 AND regr_syy(c11, c14) > 0 THEN regr_sxy(c11, c14) / sqrt(regr_sxx(c11, c14) * regr_syy(c11, c14)) END AS corr FROM x UNION ALL SELECT 'StockTurnOver' AS col_a, 'GrossProfit' AS col_b, CASE WHEN regr_count(c12, c14) >= 2 AND regr_sxx(c12, c14) > 0 AND regr_syy(c12, c14) > 0 THEN regr_sxy(c12, c14) / sqrt(regr_sxx(c12, c14) * regr_syy(c12, c14)) END AS corr FROM x UNION ALL SELECT 'StockTurnOver' AS col_a, 'ProfitMargin' AS col_b, CASE WHEN regr_count(c13, c14) >= 2 AND regr_sxx(c13, c14) > 0 AND regr_syy(c13, c14) > 0 THEN regr_sxy(c13, c14) / sqrt(regr_sxx(c13, c14) * regr_syy(c13, c14)) END AS corr FROM x UNION ALL SELECT 'StockTurnOver' AS col_a, 'StockTurnOver' AS col_b, CASE WHEN count(*) FILTER (WHERE c14 IS NOT NULL) >= 2 AND var_pop(c14) > 0 THEN 1.0 END AS corr FROM x UNION ALL SELECT 'StockTurnOver' AS col_a, 'SalesToPurchaseRatio' AS col_b, CASE WHEN regr_count(c15, c14) >= 2 AND regr_sxx(c15, c14) > 0 AND regr_syy(c15, c14) > 0 THEN regr_sxy(c15, c14) / sqrt(regr_sxx(c15, c14) * regr_syy(c15, c14)) END AS corr FROM x UNION ALL SELECT 'SalesToPurchaseRatio' AS col_a, 'VendorNumber' AS col_b, CASE WHEN regr_count(c0, c15) >= 2 AND regr_sxx(c0, c15) > 0 AND regr_syy(c0, c15) > 0 THEN regr_sxy(c0, c15) / sqrt(regr_sxx(c0, c15) * regr_syy(c0, c15)) END AS corr FROM x UNION ALL SELECT 'SalesToPurchaseRatio' AS col_a, 'Brand' AS col_b, CASE WHEN regr_count(c1, c15) >= 2 AND regr_sxx(c1, c15) > 0 AND regr_syy(c1, c15) > 0 THEN regr_sxy(c1, c15) / sqrt(regr_sxx(c1, c15) * regr_syy(c1, c15)) END AS corr FROM x UNION ALL SELECT 'SalesToPurchaseRatio' AS col_a, 'PurchasePrice' AS col_b, CASE WHEN regr_count(c2, c15) >= 2 AND regr_sxx(c2, c15) > 0 AND regr_syy(c2, c15) > 0 THEN regr_sxy(c2, c15) / sqrt(regr_sxx(c2, c15) * regr_syy(c2, c15)) END AS corr FROM x UNION ALL SELECT 'SalesToPurchaseRatio' AS col_a, 'ActualPrice' AS col_b, CASE WHEN regr_count(c3, c15) >= 2 AND regr_sxx(c3, c15) > 0 AND regr_syy(c3, c15) > 0 THEN regr_sxy(c3, c15) / sqrt(regr_sxx(c3, c15) * regr_syy(c3, c15)) END AS corr FROM x UNION ALL SELECT 'SalesToPurchaseRatio' AS col_a, 'Volume' AS col_b, CASE WHEN regr_count(c4, c15) >= 2 AND regr_sxx(c4, c15) > 0 AND regr_syy(c4, c15) > 0 THEN regr_sxy(c4, c15) / sqrt(regr_sxx(c4, c15) * regr_syy(c4, c15)) END AS corr FROM x UNION ALL SELECT 'SalesToPurchaseRatio' AS col_a, 'TotalPurchaseQuantity' AS col_b, CASE WHEN regr_count(c5, c15) >= 2 AND regr_sxx(c5, c15) > 0 AND regr_syy(c5, c15) > 0 THEN regr_sxy(c5, c15) / sqrt(regr_sxx(c5, c15) * regr_syy(c5, c15)) END AS corr FROM x UNION ALL SELECT 'SalesToPurchaseRatio' AS col_a, 'TotalPurchaseDollars' AS col_b, CASE WHEN regr_count(c6, c15) >= 2 AND regr_sxx(c6, c15) > 0 AND regr_syy(c6, c15) > 0 THEN regr_sxy(c6, c15) / sqrt(regr_sxx(c6, c15) * regr_syy(c6, c15)) END AS corr FROM x UNION ALL SELECT 'SalesToPurchaseRatio' AS col_a, 'TotalSalesQuantity' AS col_b, CASE WHEN regr_count(c7, c15) >= 2 AND regr_sxx(c7, c15) > 0 AND regr_syy(c7, c15) > 0 THEN regr_sxy(c7, c15) / sqrt(regr_sxx(c7, c15) * regr_syy(c7, c15)) END AS corr FROM x UNION ALL SELECT 'SalesToPurchaseRatio' AS col_a, 'TotalSalesDollars' AS col_b, CASE WHEN regr_count(c8, c15) >= 2 AND regr_sxx(c8, c15) > 0 AND regr_syy(c8, c15) > 0 THEN regr_sxy(c8, c15) / sqrt(regr_sxx(c8, c15) * regr_syy(c8, c15)) END AS corr FROM x UNION ALL SELECT 'SalesToPurchaseRatio' AS col_a, 'TotalExciseTax' AS col_b, CASE WHEN regr_count(c9, c15) >= 2 AND regr_sxx(c9, c15) > 0 AND regr_syy(c9, c15) > 0 THEN regr_sxy(c9, c15) / sqrt(regr_sxx(c9, c15) * regr_syy(c9, c15)) END AS corr FROM x UNION ALL SELECT 'SalesToPurchaseRatio' AS col_a, 'TotalAdditionalCharges' AS col_b, CASE WHEN regr_count(c10, c15) >= 2 AND regr_sxx(c10, c15) > 0 AND regr_syy(c10, c15) > 0 THEN regr_sxy(c10, c15) / sqrt(regr_sxx(c10, c15) * regr_syy(c10, c15)) END AS corr FROM x UNION ALL SELECT 'SalesToPurchaseRatio' AS col_a, 'TotalSalesPrice' AS col_b, CASE WHEN regr_count(c11, c15) >= 2 AND regr_sxx(c11, c15) > 0 AND regr_syy(c11, c15) > 0 THEN regr_sxy(c11, c15) / sqrt(regr_sxx(c11, c15) * regr_syy(c11, c15)) END AS corr FROM x UNION ALL SELECT 'SalesToPurchaseRatio' AS col_a, 'GrossProfit' AS col_b, CASE WHEN regr_count(c12, c15) >= 2 AND regr_sxx(c12, c15) > 0 AND regr_syy(c12, c15) > 0 THEN regr_sxy(c12, c15) / sqrt(regr_sxx(c12, c15) * regr_syy(c12, c15)) END AS corr FROM x UNION ALL SELECT 'SalesToPurchaseRatio' AS col_a, 'ProfitMargin' AS col_b, CASE WHEN regr_count(c13, c15) >= 2 AND regr_sxx(c13, c15) > 0 AND regr_syy(c13, c15) > 0 THEN regr_sxy(c13, c15) / sqrt(regr_sxx(c13, c15) * regr_syy(c13, c15)) END AS corr FROM x UNION ALL SELECT 'SalesToPurchaseRatio' AS col_a, 'StockTurnOver' AS col_b, CASE WHEN regr_count(c14, c15) >= 2 AND regr_sxx(c14, c15) > 0 AND regr_syy(c14, c15) > 0 THEN regr_sxy(c14, c15) / sqrt(regr_sxx(c14, c15) * regr_syy(c14, c15)) END AS corr FROM x UNION ALL SELECT 'SalesToPurchaseRatio' AS col_a, 'SalesToPurchaseRatio' AS col_b, CASE WHEN count(*) FILTER (WHERE c15 IS NOT NULL) >= 2 AND var_pop(c15) > 0 THEN 1.0 END AS corr FROM x
