SELECT * FROM vendor_invoice WHERE VendorNumber = 5523
