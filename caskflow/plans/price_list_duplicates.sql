SELECT Brand, count(*) AS rows, count(DISTINCT VendorNumber) AS vendors, count(DISTINCT PurchasePrice) AS prices
FROM purchase_prices GROUP BY 1 HAVING count(*) >= 2
