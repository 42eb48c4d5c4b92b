WITH pg AS (
  SELECT l.VendorNumber, regexp_replace(l.VendorName, ' +$', '') AS VendorName, regexp_replace(l.Description, ' +$', '') AS Description, l.Brand,
         l.PurchasePrice, p.Price AS ActualPrice, regexp_replace(p.Volume, ' +$', '') AS Volume,
         CAST(sum(l.Quantity) AS BIGINT) AS TotalPurchaseQuantity, CAST(sum(l.Dollars) AS DECIMAL(25,4)) AS TotalPurchaseDollars
  FROM purchases l JOIN purchase_prices p ON l.Brand = p.Brand WHERE l.PurchasePrice > 0 GROUP BY 1, 2, 3, 4, 5, 6, 7),
sg AS (SELECT VendorNo, Brand, CAST(sum(SalesQuantity) AS BIGINT) AS TotalSalesQuantity, CAST(sum(ExciseTax) AS DECIMAL(25,4)) AS TotalExciseTax,
       CAST(sum(SalesPrice) AS DECIMAL(25,4)) AS TotalSalesPrice, CAST(sum(SalesDollars) AS DECIMAL(25,4)) AS TotalSalesDollars FROM retail_sales GROUP BY 1, 2),
fg AS (SELECT VendorNumber, CAST(sum(Freight) AS DECIMAL(25,4)) AS Freight FROM vendor_invoice GROUP BY 1),
f AS (
  SELECT pg.VendorNumber, regexp_replace(regexp_replace(pg.VendorName, '^[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g') AS VendorName,
         regexp_replace(regexp_replace(pg.Description, '^[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g') AS Description, pg.Brand,
         CAST(coalesce(pg.PurchasePrice, 0) AS DECIMAL(15,4)) AS PurchasePrice, CAST(coalesce(pg.ActualPrice, 0) AS DECIMAL(15,4)) AS ActualPrice,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(pg.Volume, '^[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(pg.Volume, '^[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END, 0.0) AS Volume,
         coalesce(pg.TotalPurchaseQuantity, 0) AS TotalPurchaseQuantity, CAST(coalesce(pg.TotalPurchaseDollars, 0) AS DECIMAL(25,4)) AS TotalPurchaseDollars,
         coalesce(sg.TotalSalesQuantity, 0) AS TotalSalesQuantity, CAST(coalesce(sg.TotalSalesDollars, 0) AS DECIMAL(25,4)) AS TotalSalesDollars,
         CAST(coalesce(sg.TotalExciseTax, 0) AS DECIMAL(25,4)) AS TotalExciseTax, CAST(coalesce(fg.Freight, 0) AS DECIMAL(25,4)) AS TotalAdditionalCharges,
         CAST(coalesce(sg.TotalSalesPrice, 0) AS DECIMAL(25,4)) AS TotalSalesPrice
  FROM pg LEFT JOIN sg ON pg.VendorNumber = sg.VendorNo AND pg.Brand = sg.Brand LEFT JOIN fg ON pg.VendorNumber = fg.VendorNumber)
SELECT *, CAST(TotalSalesDollars - TotalPurchaseDollars AS DECIMAL(25,4)) AS GrossProfit,
       (CASE WHEN CAST(TotalSalesDollars AS DOUBLE) <> 0 THEN CAST(TotalSalesDollars - TotalPurchaseDollars AS DOUBLE) / CAST(TotalSalesDollars AS DOUBLE) WHEN CAST(TotalSalesDollars - TotalPurchaseDollars AS DOUBLE) > 0 THEN 'Infinity'::DOUBLE WHEN CAST(TotalSalesDollars - TotalPurchaseDollars AS DOUBLE) < 0 THEN '-Infinity'::DOUBLE END) * 100.0 AS ProfitMargin,
       CASE WHEN CAST(TotalPurchaseQuantity AS DOUBLE) <> 0 THEN CAST(TotalSalesQuantity AS DOUBLE) / CAST(TotalPurchaseQuantity AS DOUBLE) WHEN CAST(TotalSalesQuantity AS DOUBLE) > 0 THEN 'Infinity'::DOUBLE WHEN CAST(TotalSalesQuantity AS DOUBLE) < 0 THEN '-Infinity'::DOUBLE END AS StockTurnOver,
       CASE WHEN CAST(TotalPurchaseDollars AS DOUBLE) <> 0 THEN CAST(TotalSalesDollars AS DOUBLE) / CAST(TotalPurchaseDollars AS DOUBLE) WHEN CAST(TotalSalesDollars AS DOUBLE) > 0 THEN 'Infinity'::DOUBLE WHEN CAST(TotalSalesDollars AS DOUBLE) < 0 THEN '-Infinity'::DOUBLE END AS SalesToPurchaseRatio
FROM f
