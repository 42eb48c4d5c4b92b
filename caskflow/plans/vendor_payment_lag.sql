WITH i AS (SELECT DISTINCT PONumber, VendorNumber, date_diff('day', InvoiceDate, PayDate) AS days FROM vendor_invoice)
SELECT VendorNumber, count(*) AS invoices, count(*) - count(days) AS unpaid, avg(days) AS mean_days,
       median(days::DOUBLE) AS median_days, max(days)::INTEGER AS max_days
FROM i GROUP BY 1
