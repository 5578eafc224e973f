"""Runnable jobs: one function per warehouse table, check, report and KPI.

Each job takes a SparkSession and the folder holding the source tables
(`<folder>/<table>.parquet`) and returns a DataFrame. Jobs that name a stored table
build it on first use (with its inputs) and read it back, so a session that runs many
jobs over one folder computes each layer once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketstar.plans import complaints as CP
from marketstar.plans import delivery_risk as DR
from marketstar.plans import demand as DM
from marketstar.plans import drift as DF
from marketstar.plans import fact_months as FM
from marketstar.plans import history as H
from marketstar.plans import kpis as K
from marketstar.plans import marts as M
from marketstar.plans import quality as Q
from marketstar.plans import recommendations as RC
from marketstar.plans import refresh as RF
from marketstar.plans import reports as R
from marketstar.streaming import jobs as ST
from marketstar.streaming import overdue as OV
from marketstar.warehouse import Warehouse


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.for_source(spark, source_dir)


def _t(spark, source_dir, name) -> DataFrame:
    return _wh(spark, source_dir).table(name)


# ------------------------------------------------------------------ staging
def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers with title-cased city, upper-cased state and region; exact repeats removed."""
    return _t(spark, source_dir, "stg_customers")


def stg_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchants cleaned like buyers; exact repeats removed."""
    return _t(spark, source_dir, "stg_sellers")


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with translated category, volume, weight and size bands; repeats removed."""
    return _t(spark, source_dir, "stg_products")


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with normalised status, dates, delivery and delay days and lateness."""
    return _t(spark, source_dir, "stg_orders")


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line with revenue, total value and invalid-amount flags."""
    return _t(spark, source_dir, "stg_order_items")


def stg_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every payment with a cleaned type and an installment band."""
    return _t(spark, source_dir, "stg_payments")


def stg_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every review with comment flag, sentiment, response days and dates."""
    return _t(spark, source_dir, "stg_reviews")


def stg_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per zip prefix: city, state, mean coordinates and point count."""
    return _t(spark, source_dir, "stg_geolocation")


# ------------------------------------------------------------------ warehouse
def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar rows for every date that occurs in orders, items and reviews."""
    return _t(spark, source_dir, "dim_date")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: one keyed row per cleaned customer row."""
    return _t(spark, source_dir, "dim_customer")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """First product version: key, category, weight, volume, bands and history columns."""
    return _t(spark, source_dir, "dim_product").select(
        "product_sk", "product_id", "product_category_name", "product_category_name_english",
        "product_weight_g", "product_volume_cm3", "product_weight_band", "product_size_band",
        "valid_from", "valid_to", "is_current", "record_hash")


def seller_performance_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller revenue, orders, per-item late rate and performance segment."""
    return _t(spark, source_dir, "seller_performance").drop("first_sale_date")


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """First seller version with segment and history columns."""
    return _t(spark, source_dir, "dim_seller")


def dim_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """One keyed row per cleaned order status, with a description."""
    return _t(spark, source_dir, "dim_order_status")


def dim_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """One keyed row per observed (payment type, installment band) pair."""
    return _t(spark, source_dir, "dim_payment_type")


def fact_order_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order item fact keyed to its order's dates, customer, product, seller and status."""
    return _t(spark, source_dir, "fact_order_item")


def fact_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment fact keyed to purchase date, customer, payment type and status."""
    return _t(spark, source_dir, "fact_payment")


def fact_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review fact with dates, customer, status, score, sentiment and response days."""
    return _t(spark, source_dir, "fact_review")


def order_item_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: items, distinct sellers, total price and freight (invalid rows included)."""
    return _t(spark, source_dir, "order_item_summary")


def fact_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery fact: one row per cleaned order with dates, measures and item summary."""
    return _t(spark, source_dir, "fact_delivery")


# ------------------------------------------------------------------ marts
def mart_sales_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly valid-item sales by customer state, region and product category."""
    return _t(spark, source_dir, "sales_performance")


def mart_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly delivery outcomes by customer state, region and delivery status."""
    return _t(spark, source_dir, "delivery_performance")


def mart_customer_satisfaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly review outcomes by customer state, region and sentiment."""
    return _t(spark, source_dir, "customer_satisfaction")


def seller_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid-item sales measures per seller key, with the seller id."""
    wh = _wh(spark, source_dir)
    ids = wh.table("dim_seller").select("seller_sk", "seller_id")
    s = wh.table("seller_sales")
    return s.join(ids, "seller_sk", "left").select("seller_sk", "seller_id", *[
        c for c in s.columns if c != "seller_sk"])


def seller_delivery_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery and review measures per seller key over its distinct orders."""
    wh = _wh(spark, source_dir)
    ids = wh.table("dim_seller").select("seller_sk", "seller_id")
    s = wh.table("seller_delivery_review")
    return s.join(ids, "seller_sk", "left").select("seller_sk", "seller_id", *[
        c for c in s.columns if c != "seller_sk"])


def seller_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current sellers ranked by valid-item revenue; no-revenue sellers rank first."""
    wh = _wh(spark, source_dir)
    current = wh.table("dim_seller").where("is_current")
    return M.seller_revenue_rank(current, wh.table("seller_sales")).select(
        "seller_sk", "seller_id", "total_revenue", "revenue_rank")


def mart_seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One scorecard row per current seller, with rank and scorecard segment."""
    return _t(spark, source_dir, "seller_scorecard")


# ------------------------------------------------------------------ reports
def delivery_status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned orders per delivery performance status, largest first."""
    return R.delivery_status_distribution(_t(spark, source_dir, "stg_orders"))


def sentiment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned reviews per sentiment, largest first."""
    return R.sentiment_distribution(_t(spark, source_dir, "stg_reviews"))


def payment_type_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments and summed values per cleaned payment type, largest count first."""
    return R.payment_type_distribution(_t(spark, source_dir, "stg_payments"))


def order_item_star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first twenty order item fact rows by grain, resolved to readable attributes."""
    wh = _wh(spark, source_dir)
    return R.order_item_star_view(wh.table("fact_order_item"), wh.table("dim_date"),
                                  wh.table("dim_customer"), wh.table("dim_product"),
                                  wh.table("dim_seller"), wh.table("dim_order_status"))


def review_score_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review fact rows per score and sentiment by ascending score."""
    return R.review_score_distribution(_t(spark, source_dir, "fact_review"))


def delivery_status_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery fact rows and mean delivery and delay days per status."""
    return R.delivery_status_profile(_t(spark, source_dir, "fact_delivery"))


def payment_star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first twenty payment fact rows by grain with date, place and type attributes."""
    wh = _wh(spark, source_dir)
    return R.payment_star_view(wh.table("fact_payment"), wh.table("dim_date"),
                               wh.table("dim_customer"), wh.table("dim_payment_type"))


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten product categories with the most valid-item revenue."""
    return R.top_categories(_t(spark, source_dir, "sales_performance"))


def sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid-item sales per customer region, by descending revenue."""
    return R.sales_by_region(_t(spark, source_dir, "sales_performance"))


def delivery_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery status: summed orders and unweighted means of the mart's figures."""
    return R.delivery_overview(_t(spark, source_dir, "delivery_performance"))


def satisfaction_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sentiment: summed reviews and unweighted means of the mart's figures."""
    return R.satisfaction_overview(_t(spark, source_dir, "customer_satisfaction"))


def top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten scorecard sellers with the highest revenue."""
    return R.top_sellers(_t(spark, source_dir, "seller_scorecard"))


def sellers_needing_attention(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty highest-revenue sellers whose scorecard segment is Needs Attention."""
    return R.sellers_needing_attention(_t(spark, source_dir, "seller_scorecard"))


# ------------------------------------------------------------------ KPIs and cube
def kpi_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales headline: revenue, freight, orders and average order value."""
    return K.kpi_sales(_t(spark, source_dir, "sales_performance"))


def kpi_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per purchase month for the sales trend chart."""
    return K.kpi_revenue_by_month(_t(spark, source_dir, "sales_performance"))


def kpi_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery headline: orders, late orders, late and on-time rates, mean days."""
    return K.kpi_delivery(_t(spark, source_dir, "delivery_performance"))


def kpi_satisfaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Satisfaction headline: reviews, mean score, negative and positive rates."""
    return K.kpi_satisfaction(_t(spark, source_dir, "customer_satisfaction"))


def kpi_delay_vs_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delay against mean review score per customer state."""
    return K.kpi_delay_vs_score(_t(spark, source_dir, "customer_satisfaction"))


def kpi_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller headline: sellers, revenue, mean review score and mean late rate."""
    return K.kpi_sellers(_t(spark, source_dir, "seller_scorecard"))


def kpi_seller_revenue_vs_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each scorecard seller's revenue and mean review score."""
    return K.kpi_seller_revenue_vs_score(_t(spark, source_dir, "seller_scorecard"))


def kpi_seller_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers per scorecard segment."""
    return K.kpi_seller_segments(_t(spark, source_dir, "seller_scorecard"))


def kpi_late_rate_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late delivery rate per customer region."""
    return K.kpi_late_rate_by_region(_t(spark, source_dir, "delivery_performance"))


def kpi_orders_by_delivery_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per delivery status and their share."""
    return K.kpi_orders_by_delivery_status(_t(spark, source_dir, "delivery_performance"))


def kpi_reviews_by_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews and mean score per sentiment."""
    return K.kpi_reviews_by_sentiment(_t(spark, source_dir, "customer_satisfaction"))


def olap_sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid-item sales with subtotals along time, place and category hierarchies."""
    wh = _wh(spark, source_dir)
    return K.olap_sales_cube(wh.table("fact_order_item"), wh.table("dim_date"),
                             wh.table("dim_customer"), wh.table("dim_product"),
                             date_rows=wh.rows("dim_date"))


# ------------------------------------------------------------------ data quality
def dq_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every staging, warehouse and mart table."""
    return Q.dq_row_counts(_wh(spark, source_dir))


def dq_staging_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging rows that break value rules: early deliveries, bad amounts, unknown categories."""
    return Q.dq_staging_rules(_wh(spark, source_dir))


def dq_duplicate_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order item grain values occurring more than once in the order item fact."""
    return Q.dq_duplicate_grain(_wh(spark, source_dir))


def dq_missing_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose dimension lookups failed, per fact and key."""
    return Q.dq_missing_keys(_wh(spark, source_dir))


def dq_amount_sanity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with negative amounts and payments with missing or negative values."""
    return Q.dq_amount_sanity(_wh(spark, source_dir))


def dq_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging against fact row counts for payments, reviews and orders."""
    return Q.dq_count_reconciliation(_wh(spark, source_dir))


def dq_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid fact revenue against revenue summed over the sales mart."""
    return Q.dq_revenue_reconciliation(_wh(spark, source_dir))


def dq_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural and surrogate keys occurring more than once, per table."""
    return Q.dq_unique_keys(_wh(spark, source_dir))


def dq_referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact foreign keys pointing to no dimension row, per reference."""
    return Q.dq_referential_integrity(_wh(spark, source_dir))


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in warehouse columns that must be filled."""
    return Q.dq_not_null(_wh(spark, source_dir))


# ------------------------------------------------------------------ audited refreshes
def raw_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the nine sources into the raw layer under an audited run; the run's file log."""
    return RF.raw_load(_wh(spark, source_dir))


def etl_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run-log row of the latest raw load."""
    return RF.etl_run_log(_wh(spark, source_dir))


def staging_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the eight staging tables; rows written per table."""
    return RF.staging_refresh(_wh(spark, source_dir))


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild dimensions and facts; rows and duplicate natural keys per table."""
    return RF.warehouse_refresh(_wh(spark, source_dir))


def mart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the four marts; rows written per mart."""
    return RF.mart_refresh(_wh(spark, source_dir))


def quality_check_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the quality checks and append them to the quality results table."""
    return RF.quality_check_run(_wh(spark, source_dir))


def quality_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months whose prices, freight, payments or scores are distributed unlike the month before."""
    return DF.quality_drift(_wh(spark, source_dir))


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw load, staging, warehouse, marts and checks under one audited run."""
    return RF.full_refresh(_wh(spark, source_dir))


def fact_month_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the four facts by purchase month; the rows and orders of each month."""
    return FM.store_months(_wh(spark, source_dir))


def late_delivery_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each order of the last 90 days is to arrive late, as known at purchase."""
    return DR.score_recent_orders(_wh(spark, source_dir))


# ------------------------------------------------------------------ history
def product_history_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension after applying its earliest dated snapshot."""
    return H.product_history(_wh(spark, source_dir), replay=False)


def seller_history_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seller dimension after applying its earliest dated snapshot."""
    return H.seller_history(_wh(spark, source_dir), replay=False)


def product_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension after applying every snapshot in date order."""
    return H.product_history(_wh(spark, source_dir), replay=True)


def seller_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seller dimension after applying every snapshot in date order."""
    return H.seller_history(_wh(spark, source_dir), replay=True)


def history_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every product and seller snapshot not applied yet to the stored history; what each changed."""
    return H.refresh_history(_wh(spark, source_dir))


def _replayed_products(wh) -> DataFrame:
    return H.built_history(wh, "product", replay=True)


def scd2_as_of_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order item with the product version valid on its order's purchase date."""
    wh = _wh(spark, source_dir)
    return H.items_as_of_purchase(wh.table("stg_order_items"), wh.table("stg_orders"),
                                  _replayed_products(wh)).select(
        "order_id", "order_item_id", "product_id", "order_purchase_date", "product_sk",
        "product_category_name_english")


def sales_by_category_as_of_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly valid-item revenue per category as classified at purchase time."""
    wh = _wh(spark, source_dir)
    rows = H.items_as_of_purchase(wh.table("stg_order_items"), wh.table("stg_orders"),
                                  _replayed_products(wh), "price", "freight_value")
    return H.sales_by_category_as_of_purchase(rows)


def seller_segment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each seller was in which performance segment, as known on each day."""
    wh = _wh(spark, source_dir)
    return H.seller_segment_history(wh.table("stg_sellers"), wh.table("stg_order_items"), wh.table("stg_orders"))


# ------------------------------------------------------------------ streams and approximations
def orders_stream_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders cleaned as they stream in, one copy of each distinct cleaned row."""
    return ST.orders_stream_staging(spark, source_dir)


def daily_sales_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid-item revenue and order counts per purchase day, maintained from a stream."""
    return ST.daily_sales_stream(spark, source_dir)


def review_sentiment_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews per creation day and sentiment, maintained from a stream."""
    return ST.review_sentiment_stream(spark, source_dir)


def overdue_order_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders still undelivered when their estimated delivery date passed, watched from a stream."""
    return OV.overdue_order_alerts(spark, source_dir)


def approx_sales_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly sales mart with approximate distinct counts, for very large refreshes."""
    wh = _wh(spark, source_dir)
    return M.approx_sales_performance(wh.table("fact_order_item"), wh.table("dim_date"),
                                      wh.table("dim_customer"), wh.table("dim_product"),
                                      date_rows=wh.rows("dim_date"))


def seller_sales_as_of_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly valid-item revenue per seller region as it was at the sale."""
    wh = _wh(spark, source_dir)
    rows = H.items_with_seller_as_of_sale(wh.table("stg_order_items"), wh.table("stg_orders"),
                                          H.built_history(wh, "seller", replay=True))
    return H.seller_sales_as_of_sale(rows)


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: payments total against item and freight total, with a status."""
    wh = _wh(spark, source_dir)
    return Q.payment_reconciliation(wh.table("stg_orders"), wh.table("stg_order_items"),
                                    wh.table("stg_payments"))


def geolocation_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per party type and state: customers and sellers whose zip prefix has geolocation points."""
    wh = _wh(spark, source_dir)
    return Q.geolocation_coverage(wh.table("stg_customers"), wh.table("stg_sellers"),
                                  wh.table("stg_geolocation"))


def delivery_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery days, delay days and late rate per seller-state to customer-state route."""
    wh = _wh(spark, source_dir)
    return M.delivery_routes(wh.table("fact_order_item"), wh.table("dim_seller"), wh.table("dim_customer"))


def repeat_customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers who order again within 30, 90 and 365 days, by first-purchase month."""
    wh = _wh(spark, source_dir)
    return K.repeat_customer_cohorts(wh.raw("buyers"), wh.raw("purchases"))


def mart_payment_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly payments by customer place, payment type and installment band, stored as a mart."""
    wh = _wh(spark, source_dir)
    mart = M.mart_payment_methods(wh.table("fact_payment"), wh.table("dim_date"), wh.table("dim_customer"),
                                  wh.table("dim_payment_type"), wh.rows("dim_date"), wh.rows("dim_payment_type"))
    layer = wh.layer_of("sales_performance")
    return wh.store.read(layer, "payment_methods", wh.store.write(mart, layer, "payment_methods"))


def seller_late_dispatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each seller's orders reach the carrier late, and their late deliveries."""
    wh = _wh(spark, source_dir)
    return M.seller_late_dispatch(wh.table("stg_order_items"), wh.table("stg_orders"))


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products bought in the same order, with how much more often than by chance."""
    return RC.bought_together(_wh(spark, source_dir).raw("order_lines"))


def seller_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers within 100 km of each seller, and how many of them already buy there."""
    wh = _wh(spark, source_dir)
    return RC.seller_reach(wh.table("stg_customers"), wh.table("stg_sellers"), wh.raw("purchases"),
                           wh.raw("order_lines"), wh.table("stg_geolocation"))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items each product category is expected to sell in each of four weeks."""
    return DM.demand_forecast(_wh(spark, source_dir))


def complaint_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words that set a product category's negative reviews apart."""
    wh = _wh(spark, source_dir)
    return CP.complaint_words(wh.raw("order_reviews"), wh.raw("order_lines"), wh.table("stg_products"))
