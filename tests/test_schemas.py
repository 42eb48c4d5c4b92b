"""Every job returns the columns and types its users rely on."""

import pytest

from caskflow import jobs

EXPECTED = {
    "analysis_report": "struct<report:string,rows:bigint,path:string>",
    "approx_describe_raw_sales": (
        "struct<column:string,count:bigint,mean:double,std:double,min:double,"
        "p25:double,p50:double,p75:double,max:double>"
    ),
    "approx_sales_quantiles_by_vendor": (
        "struct<VendorNo:bigint,lines:bigint,p25:double,p50:double,p75:double>"
    ),
    "box_stats": (
        "struct<column:string,q1:double,median:double,q3:double,"
        "lower_whisker:double,upper_whisker:double,outliers:bigint>"
    ),
    "brand_performance": (
        "struct<Brand:bigint,TotalSalesDollars:decimal(25,4),"
        "ProfitMargin:double>"
    ),
    "bulk_purchase_effect": "struct<OrderSize:string,rows:bigint,UnitPurchasePrice:double>",
    "cohort_margin_histogram": (
        "struct<cohort:string,bin:int,lower:double,upper:double,count:bigint>"
    ),
    "cohort_margin_intervals": (
        "struct<cohort:string,n:bigint,mean:double,std:double,lower:double,"
        "upper:double>"
    ),
    "cohort_margin_test": (
        "struct<n_top:bigint,n_low:bigint,mean_top:double,mean_low:double,"
        "t:double,dof:double,p:double,rejected:boolean>"
    ),
    "column_profile": (
        "struct<position:int,column:string,type:string,non_null:bigint,"
        "rows:bigint>"
    ),
    "correlation_matrix": "struct<col_a:string,col_b:string,corr:double>",
    "describe_numeric": (
        "struct<column:string,count:bigint,mean:double,std:double,min:double,"
        "p25:double,p50:double,p75:double,max:double>"
    ),
    "distinct_string_values": (
        "struct<column:string,raw:string,stripped:string,collapsed:string>"
    ),
    "drop_duplicate_purchases": (
        "struct<InventoryId:string,Store:bigint,Brand:bigint,"
        "Description:string,Size:string,VendorNumber:bigint,VendorName:string,"
        "PONumber:bigint,PODate:date,ReceivingDate:date,InvoiceDate:date,"
        "PayDate:date,PurchasePrice:decimal(15,4),Quantity:bigint,"
        "Dollars:decimal(15,4),Classification:bigint>"
    ),
    "duplicate_count": "struct<table:string,rows:bigint,repeats:bigint>",
    "exact_quantiles": "struct<q:double,value:double>",
    "freight_summary": "struct<VendorNumber:bigint,Freight:decimal(25,4)>",
    "histogram": (
        "struct<scope:string,column:string,bin:int,lower:double,upper:double,"
        "count:bigint>"
    ),
    "invoice_purchase_reconciliation": (
        "struct<PONumber:bigint,invoice_rows:bigint,invoice_quantity:bigint,"
        "invoice_dollars:decimal(25,4),line_rows:bigint,line_quantity:bigint,"
        "line_dollars:decimal(25,4)>"
    ),
    "invoice_stream_freight_by_vendor": (
        "struct<VendorNumber:bigint,invoices:bigint,Freight:decimal(25,4)>"
    ),
    "kernel_density": "struct<scope:string,column:string,point:int,x:double,density:double>",
    "long_descriptions": "struct<VendorNumber:bigint,Brand:bigint,column:string,length:int>",
    "low_performing_vendors": (
        "struct<rank:int,VendorName:string,TotalSalesDollars:decimal(25,4)>"
    ),
    "low_turnover_vendors": "struct<rank:int,VendorName:string,StockTurnOver:double>",
    "null_counts": "struct<table:string,column:string,nulls:bigint>",
    "order_size_price_spread": (
        "struct<OrderSize:string,q1:double,median:double,q3:double,"
        "lower_whisker:double,upper_whisker:double,outliers:bigint>"
    ),
    "order_size_terciles": (
        "struct<VendorNumber:bigint,Brand:bigint,TotalPurchaseQuantity:bigint,"
        "UnitPurchasePrice:double,OrderSize:string>"
    ),
    "price_list_duplicates": "struct<Brand:bigint,rows:bigint,vendors:bigint,prices:bigint>",
    "procurement_concentration": (
        "struct<rank:int,VendorName:string,PurchaseContribution:double>"
    ),
    "profitable_rows": (
        "struct<VendorNumber:bigint,VendorName:string,Description:string,"
        "Brand:bigint,PurchasePrice:decimal(15,4),ActualPrice:decimal(15,4),"
        "Volume:decimal(15,4),TotalPurchaseQuantity:bigint,"
        "TotalPurchaseDollars:decimal(15,4),TotalSalesQuantity:bigint,"
        "TotalSalesDollars:decimal(15,4),TotalExciseTax:decimal(15,4),"
        "TotalAdditionalCharges:decimal(15,4),TotalSalesPrice:decimal(15,4),"
        "GrossProfit:decimal(15,4),ProfitMargin:decimal(15,4),"
        "StockTurnOver:decimal(15,4),SalesToPurchaseRatio:decimal(15,4)>"
    ),
    "promotion_brands": (
        "struct<Brand:bigint,TotalSalesDollars:decimal(25,4),"
        "ProfitMargin:double,rank:int>"
    ),
    "promotion_quadrant": (
        "struct<Brand:bigint,TotalSalesDollars:decimal(25,4),"
        "ProfitMargin:double,PromotionFlag:string,low_sales:double,"
        "high_margin:double>"
    ),
    "purchase_pareto": (
        "struct<rank:int,VendorName:string,TotalPurchaseDollars:decimal(25,4),"
        "GrossProfit:decimal(25,4),TotalSalesDollars:decimal(25,4),"
        "PurchaseContribution:double,PurchaseCumulative:double>"
    ),
    "purchase_ranking": (
        "struct<VendorNumber:bigint,VendorName:string,Brand:bigint,"
        "PurchasePrice:decimal(15,4),Volume:string,ActualPrice:decimal(15,4),"
        "TotalQuantity:bigint,TotalPurchasePrice:decimal(25,4),rank:int>"
    ),
    "purchase_summary": (
        "struct<VendorNumber:bigint,VendorName:string,Description:string,"
        "Brand:bigint,ActualPrice:decimal(15,4),PurchasePrice:decimal(15,4),"
        "Volume:string,TotalPurchaseQuantity:bigint,"
        "TotalPurchaseDollars:decimal(25,4)>"
    ),
    "purchase_summary_paid": (
        "struct<VendorNumber:bigint,VendorName:string,Description:string,"
        "Brand:bigint,PurchasePrice:decimal(15,4),ActualPrice:decimal(15,4),"
        "Volume:string,TotalPurchaseQuantity:bigint,"
        "TotalPurchaseDollars:decimal(25,4)>"
    ),
    "purchases_stream_vendor_brand_totals": (
        "struct<VendorNumber:bigint,Brand:bigint,lines:bigint,"
        "TotalPurchaseQuantity:bigint,TotalPurchaseDollars:decimal(25,4),"
        "first_received:date,last_received:date>"
    ),
    "sales_by_vendor_brand": (
        "struct<VendorNo:bigint,Brand:bigint,TotalSalesPrice:decimal(25,4),"
        "TotalSalesQuantity:bigint,TotalExciseTax:decimal(25,4),"
        "TotalSales:decimal(25,4)>"
    ),
    "sales_stream_late_lines": "struct<month:date,late_lines:bigint,max_delay_days:int>",
    "sales_stream_monthly_totals": (
        "struct<month:date,lines:bigint,SalesQuantity:bigint,"
        "SalesDollars:decimal(25,4)>"
    ),
    "sales_stream_vendor_brand_totals": (
        "struct<VendorNo:bigint,Brand:bigint,lines:bigint,"
        "TotalSalesQuantity:bigint,TotalExciseTax:decimal(25,4),"
        "TotalSalesPrice:decimal(25,4),TotalSalesDollars:decimal(25,4)>"
    ),
    "sales_summary": (
        "struct<VendorNo:bigint,VendorName:string,Brand:bigint,"
        "TotalSalesQuantity:bigint,TotalExciseTax:decimal(25,4),"
        "TotalSalesPrice:decimal(25,4),TotalSalesDollars:decimal(25,4)>"
    ),
    "sales_trend": (
        "struct<month:date,lines:bigint,SalesQuantity:bigint,"
        "SalesDollars:decimal(25,4),growth:double>"
    ),
    "summary_key_check": "struct<VendorNumber:bigint,Brand:bigint,rows:bigint>",
    "table_columns": "struct<table:string,position:int,column:string,type:string>",
    "table_inventory": "struct<table:string,rows:bigint>",
    "top_brands_by_sales": (
        "struct<rank:int,Brand:bigint,TotalSalesDollars:decimal(25,4),"
        "label:string>"
    ),
    "top_frequencies": "struct<column:string,rank:int,value:string,count:bigint>",
    "top_vendors_by_sales": (
        "struct<rank:int,VendorName:string,TotalSalesDollars:decimal(25,4),"
        "label:string>"
    ),
    "unlisted_purchases": (
        "struct<VendorNumber:bigint,lines:bigint,Quantity:bigint,"
        "Dollars:decimal(25,4),brand_listed_elsewhere:bigint>"
    ),
    "unpurchased_sales": (
        "struct<VendorNo:bigint,lines:bigint,SalesQuantity:bigint,"
        "SalesDollars:decimal(25,4)>"
    ),
    "unsold_capital_by_vendor": (
        "struct<rank:int,VendorName:string,UnsoldInventory:decimal(25,4),"
        "label:string>"
    ),
    "unsold_capital_total": "struct<UnsoldInventory:decimal(25,4),label:string>",
    "vendor_invoices": (
        "struct<VendorNumber:bigint,VendorName:string,InvoiceDate:date,"
        "PONumber:bigint,PODate:date,PayDate:date,Quantity:bigint,"
        "Dollars:decimal(15,4),Freight:decimal(15,4),Approval:string>"
    ),
    "vendor_name_variants": "struct<VendorNumber:bigint,VendorName:string,rows:bigint>",
    "vendor_prices_by_brand": (
        "struct<Brand:bigint,Price:decimal(25,4),PurchasePrice:decimal(25,4)>"
    ),
    "vendor_profitability": (
        "struct<VendorName:string,TotalPurchaseDollars:decimal(25,4),"
        "TotalSalesDollars:decimal(25,4),GrossProfit:decimal(25,4),"
        "ProfitMargin:double>"
    ),
    "vendor_purchases_by_brand": (
        "struct<Brand:bigint,PurchasePrice:decimal(25,4),Quantity:bigint,"
        "Dollars:decimal(25,4)>"
    ),
    "vendor_sales_by_brand": (
        "struct<Brand:bigint,SalesQuantity:bigint,SalesPrice:decimal(25,4),"
        "ExciseTax:decimal(25,4),SalesDollars:decimal(25,4)>"
    ),
    "vendor_summary": (
        "struct<VendorNumber:bigint,VendorName:string,Description:string,"
        "Brand:bigint,PurchasePrice:decimal(15,4),ActualPrice:decimal(15,4),"
        "Volume:decimal(15,4),TotalPurchaseQuantity:bigint,"
        "TotalPurchaseDollars:decimal(15,4),TotalSalesQuantity:bigint,"
        "TotalSalesDollars:decimal(15,4),TotalExciseTax:decimal(15,4),"
        "TotalAdditionalCharges:decimal(15,4),TotalSalesPrice:decimal(15,4),"
        "GrossProfit:decimal(15,4),ProfitMargin:decimal(15,4),"
        "StockTurnOver:decimal(15,4),SalesToPurchaseRatio:decimal(15,4)>"
    ),
    "vendor_summary_paid": (
        "struct<VendorNumber:bigint,VendorName:string,Description:string,"
        "Brand:bigint,PurchasePrice:decimal(15,4),ActualPrice:decimal(15,4),"
        "Volume:double,TotalPurchaseQuantity:bigint,"
        "TotalPurchaseDollars:decimal(25,4),TotalSalesQuantity:bigint,"
        "TotalSalesDollars:decimal(25,4),TotalExciseTax:decimal(25,4),"
        "TotalAdditionalCharges:decimal(25,4),TotalSalesPrice:decimal(25,4),"
        "GrossProfit:decimal(25,4),ProfitMargin:double,StockTurnOver:double,"
        "SalesToPurchaseRatio:double>"
    ),
    "vendor_totals": (
        "struct<VendorName:string,TotalPurchaseDollars:decimal(25,4),"
        "GrossProfit:decimal(25,4),TotalSalesDollars:decimal(25,4)>"
    ),
    "volume_parse_failures": (
        "struct<Brand:bigint,Description:string,Price:decimal(15,4),"
        "Size:string,Volume:string,Classification:bigint,"
        "PurchasePrice:decimal(15,4),VendorNumber:bigint,VendorName:string>"
    ),
    "write_clustered": "struct<table:string,rows:bigint>",
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_output_schema(spark, sf0001, name):
    assert getattr(jobs, name)(spark, sf0001).schema.simpleString() == EXPECTED[name]
