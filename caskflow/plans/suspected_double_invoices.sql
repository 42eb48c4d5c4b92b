WITH i AS (SELECT DISTINCT VendorNumber, PONumber, Quantity, InvoiceDate, Dollars FROM vendor_invoice WHERE Dollars > 0)
SELECT a.VendorNumber, a.PONumber, b.PONumber AS OtherPONumber, a.InvoiceDate, b.InvoiceDate AS OtherInvoiceDate,
       a.Dollars, b.Dollars AS OtherDollars
FROM i a JOIN i b ON a.VendorNumber = b.VendorNumber AND a.Quantity = b.Quantity AND a.PONumber < b.PONumber
WHERE abs(date_diff('day', a.InvoiceDate, b.InvoiceDate)) <= 7
  AND 100 * abs(a.Dollars - b.Dollars) <= greatest(a.Dollars, b.Dollars)
