"""The summary builds and business questions on a hand-sized case."""

from decimal import Decimal

import pytest

from caskflow.plans import reports
from caskflow.plans.summary import profitable_rows, vendor_summary, vendor_summary_paid
from tests.helpers import tables

# Vendors, brands and amounts below are made up for the test.
PRICES = [
    dict(VendorNumber=1, Brand=10, Price=15, PurchasePrice=10, Volume="750"),
    dict(VendorNumber=1, Brand=20, Price=30, PurchasePrice=20, Volume="1000"),
    dict(VendorNumber=2, Brand=30, Price=5, PurchasePrice=0, Volume="50"),
    dict(VendorNumber=2, Brand=40, Price=12, PurchasePrice=8, Volume="162.5"),
    dict(VendorNumber=3, Brand=50, Price=9, PurchasePrice=6, Volume="Unknown"),
]
PURCHASES = [
    dict(VendorNumber=1, VendorName="ACME  ", Brand=10, Description="Red  Wine", PurchasePrice=10, Quantity=6, Dollars=60),
    dict(VendorNumber=1, VendorName="ACME", Brand=10, Description="Red  Wine", PurchasePrice=10, Quantity=4, Dollars=40),
    dict(VendorNumber=1, VendorName="ACME", Brand=20, Description="Gin", PurchasePrice=20, Quantity=5, Dollars=100),
    dict(VendorNumber=2, VendorName="BOLT", Brand=30, Description="Sample", PurchasePrice=0, Quantity=2, Dollars=0),
    dict(VendorNumber=2, VendorName="BOLT", Brand=40, Description="Rum", PurchasePrice=8, Quantity=10, Dollars=80),
    dict(VendorNumber=3, VendorName="CORE", Brand=10, Description="Red  Wine", PurchasePrice=11, Quantity=1, Dollars=11),
    dict(VendorNumber=2, VendorName="BOLT", Brand=99, Description="Orphan", PurchasePrice=1, Quantity=1, Dollars=1),
]
SALES = [
    dict(VendorNo=1, VendorName="ACME", Brand=10, SalesQuantity=5, SalesPrice=15, SalesDollars=75, ExciseTax=1),
    dict(VendorNo=1, VendorName="ACME", Brand=10, SalesQuantity=3, SalesPrice=15, SalesDollars=45, ExciseTax=0.5),
    dict(VendorNo=2, VendorName="BOLT", Brand=30, SalesQuantity=2, SalesPrice=5, SalesDollars=10, ExciseTax=0.1),
    dict(VendorNo=2, VendorName="BOLT", Brand=40, SalesQuantity=12, SalesPrice=12, SalesDollars=144, ExciseTax=2),
    dict(VendorNo=3, VendorName="CORE", Brand=50, SalesQuantity=1, SalesPrice=9, SalesDollars=9, ExciseTax=0.2),
]
INVOICES = [dict(VendorNumber=1, Freight=3), dict(VendorNumber=1, Freight=2), dict(VendorNumber=3, Freight=1)]


@pytest.fixture(scope="module")
def case(spark):
    return tables(spark, PRICES, PURCHASES, SALES, INVOICES)


def _by_key(df):
    return {(r.VendorNumber, r.Brand): r for r in df.collect()}


def test_script_summary(case):
    rows = _by_key(vendor_summary(case))
    assert set(rows) == {(1, 10), (1, 20), (2, 30), (2, 40)}
    r = rows[(1, 10)]
    assert r.VendorName == "ACME" and r.Description == "Red  Wine"
    assert (r.TotalPurchaseQuantity, r.TotalPurchaseDollars) == (10, Decimal("100.0000"))
    assert (r.TotalSalesQuantity, r.TotalSalesDollars) == (8, Decimal("120.0000"))
    assert r.TotalAdditionalCharges == Decimal("5.0000")
    assert (r.GrossProfit, r.ProfitMargin) == (Decimal("20.0000"), Decimal("16.6667"))
    assert (r.StockTurnOver, r.SalesToPurchaseRatio) == (Decimal("0.8000"), Decimal("1.2000"))
    r = rows[(1, 20)]
    assert (r.GrossProfit, r.ProfitMargin, r.StockTurnOver) == (Decimal("-100.0000"), 0, 0)
    r = rows[(2, 30)]
    assert (r.GrossProfit, r.ProfitMargin, r.StockTurnOver, r.SalesToPurchaseRatio) == (10, 100, 1, 0)
    r = rows[(2, 40)]
    assert (r.ProfitMargin, r.StockTurnOver, r.SalesToPurchaseRatio) == (
        Decimal("44.4444"), Decimal("1.2000"), Decimal("1.8000"))
    assert r.Volume == Decimal("162.5000") and r.TotalAdditionalCharges == 0


def test_paid_summary(case):
    rows = _by_key(vendor_summary_paid(case))
    assert set(rows) == {(1, 10), (1, 20), (2, 40), (3, 10)}
    assert rows[(1, 10)].Description == "Red Wine"
    assert rows[(1, 20)].ProfitMargin == float("-inf")
    assert rows[(3, 10)].ProfitMargin == float("-inf")
    assert rows[(3, 10)].TotalAdditionalCharges == 1
    assert rows[(1, 10)].ProfitMargin == pytest.approx(16.666666666)


def test_profitable_and_reports(case):
    s = vendor_summary(case)
    assert sorted(_by_key(profitable_rows(s))) == [(1, 10), (2, 30), (2, 40)]
    top = [(r.VendorName, float(r.TotalSalesDollars)) for r in reports.top_vendors_by_sales(s).collect()]
    assert top == [("BOLT", 154.0), ("ACME", 120.0)]
    pareto = [(r.VendorName, r.PurchaseContribution, r.PurchaseCumulative) for r in reports.purchase_pareto(s).collect()]
    assert pareto == [("ACME", 55.56, 55.56), ("BOLT", 44.44, pytest.approx(100.0))]
    conc = [(r.rank, r.VendorName, r.PurchaseContribution) for r in reports.procurement_concentration(s).orderBy("rank").collect()]
    assert conc[-1][:2] == (3, "Other Vendors") and conc[-1][2] == pytest.approx(0.0, abs=1e-9)
    slow = [(r.VendorName, r.StockTurnOver) for r in reports.low_turnover_vendors(s).collect()]
    assert slow == [("ACME", 0.8)]
    unsold = {r.VendorName: float(r.UnsoldInventory) for r in reports.unsold_capital_by_vendor(s).collect()}
    assert unsold == {"ACME": 20.0, "BOLT": -16.0}
    assert float(reports.unsold_capital_total(s).first().UnsoldInventory) == 4.0
