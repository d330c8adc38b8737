"""Reference SQL (DuckDB dialect) stating what the main jobs return.

Each constant is one SELECT over the raw tables registered as views under
their own names.  It is written independently of the DataFrame code, as the
plain relational definition of the result, and the tests compare the jobs
with it.  Rounding is half away from zero, computed in integers.
"""

from __future__ import annotations

from marketlens.config import (
    ACQUISITION_SOURCES, CONTACT_CHANNELS, DISCOUNT_STEPS, ORDER_CHANNELS, ORDER_WINDOW, PAYMENT_METHODS, PERSONA_AGE_RANGE,
    PERSONAS, QUANTITY_RANGE, CohortPlan, Namespaces,
)
from marketlens.operators.funnel import RECOMMENDATION_TEXTS
from marketlens.sources.tables import SCHEMAS


def _hu(num: str, den: str, places: int) -> str:
    """SQL for num / den rounded half away from zero to `places` decimals (null when den <= 0)."""
    s = 10 ** places
    return (f"(CASE WHEN ({den}) > 0 THEN sign({num}) * ((2 * abs({num}) * {s} + ({den})) // (2 * ({den}))) "
            f"/ {s}.0 END)")


_T = "' ' || chr(9)"

# Distinct typed order lines, valid lines, catalogue, distinct shoppers and cohort.
_BASE = f"""
shop AS (
  SELECT DISTINCT trim(customer_id, {_T}) AS customer_id, persona, join_date, is_story_customer,
         story_customer_id, preferred_channel
  FROM shoppers
),
typed AS (
  SELECT trim(order_id, {_T}) AS order_id, trim(customer_id, {_T}) AS customer_id,
         trim(product_id, {_T}) AS product_id, try_strptime(order_date, '%Y-%m-%d')::DATE AS order_day,
         quantity, final_price, discount_pct, upper(nullif(trim(channel, {_T}), '')) AS channel,
         nullif(trim(payment_method, {_T}), '') AS payment_method
  FROM (SELECT DISTINCT order_id, customer_id, order_date, product_id, quantity, final_price, discount_pct,
               channel, payment_method FROM order_lines)
),
valid AS (SELECT * FROM typed WHERE order_day IS NOT NULL AND quantity BETWEEN 1 AND 4),
prod AS (SELECT trim(product_id, {_T}) AS product_id, min(category) AS category, min(name) AS name
         FROM products GROUP BY 1),
cohort AS (
  SELECT customer_id, arg_min(story_type, story_customer_id) AS story_type,
         arg_min(journey_stage, story_customer_id) AS journey_stage,
         arg_min(engagement_level, story_customer_id) AS engagement_level
  FROM (SELECT trim(customer_id, {_T}) AS customer_id, * EXCLUDE (customer_id) FROM showcase_cohort) GROUP BY 1
)"""

_STATS = f"""
stats AS (
  SELECT v.customer_id, count(*) AS frequency, max(order_day) AS last_order, min(order_day) AS first_order,
         sum(final_price) AS spend, count(final_price) AS priced, max(final_price) AS max_price,
         min(final_price) AS min_price, sum(quantity) AS total_quantity,
         sum(discount_pct) AS disc_sum, count(discount_pct) AS disc_n,
         count(*) FILTER (WHERE discount_pct > 0) AS disc_pos,
         count(*) FILTER (WHERE channel = 'WEBSITE') AS web, count(*) FILTER (WHERE channel = 'APP') AS app,
         count(*) FILTER (WHERE channel = 'WHATSAPP') AS wa,
         count(*) FILTER (WHERE p.category = 'Baby Care') AS baby_care_orders,
         count(*) FILTER (WHERE p.category = 'Family Essentials') AS family_essentials_orders,
         count(*) FILTER (WHERE p.category = 'Wellness') AS wellness_orders,
         count(*) FILTER (WHERE p.category = 'Self Care') AS self_care_orders,
         count(*) FILTER (WHERE p.category = 'Nutrition') AS nutrition_orders
  FROM valid v LEFT JOIN prod p USING (product_id)
  GROUP BY v.customer_id
),
pay AS (
  SELECT customer_id, payment_method AS top_payment FROM (
    SELECT customer_id, payment_method,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, payment_method) AS rn
    FROM valid WHERE payment_method IS NOT NULL GROUP BY 1, 2)
  WHERE rn = 1
),
measures AS (
  SELECT s.*, coalesce(spend, 0) AS monetary,
         coalesce({_hu('CAST(spend * 100 AS BIGINT)', 'priced * 100', 2)}, 0.0) AS avg_order_value,
         coalesce({_hu('disc_sum', 'disc_n', 2)}, 0.0) AS avg_discount_pct,
         coalesce({_hu('disc_pos', 'disc_n', 4)}, 0.0) AS discount_usage_rate,
         coalesce({_hu('web', 'web + app + wa', 4)}, 0.0) AS website_orders_pct,
         coalesce({_hu('app', 'web + app + wa', 4)}, 0.0) AS app_orders_pct,
         coalesce({_hu('wa', 'web + app + wa', 4)}, 0.0) AS whatsapp_orders_pct,
         coalesce(pay.top_payment, 'UNKNOWN') AS preferred_payment_method,
         CASE WHEN greatest(baby_care_orders, family_essentials_orders, nutrition_orders, self_care_orders,
                            wellness_orders) = 0 THEN 'UNKNOWN'
              WHEN baby_care_orders = greatest(baby_care_orders, family_essentials_orders, nutrition_orders,
                                               self_care_orders, wellness_orders) THEN 'Baby Care'
              WHEN family_essentials_orders = greatest(family_essentials_orders, nutrition_orders,
                                                       self_care_orders, wellness_orders) THEN 'Family Essentials'
              WHEN nutrition_orders = greatest(nutrition_orders, self_care_orders, wellness_orders) THEN 'Nutrition'
              WHEN self_care_orders >= wellness_orders THEN 'Self Care'
              ELSE 'Wellness' END AS favorite_category,
         CASE WHEN frequency >= 2 THEN {_hu("date_diff('day', first_order, last_order)", 'frequency - 1', 2)}
              ELSE 0.0 END AS avg_days_between_orders
  FROM stats s LEFT JOIN pay USING (customer_id)
)"""

_FEATURES = f"""
joined AS (SELECT * FROM shop LEFT JOIN measures USING (customer_id)),
ref AS (SELECT max(last_order) + 1 AS r FROM joined),
features AS (
  SELECT j.customer_id, persona, coalesce(CAST(is_story_customer AS INTEGER), 0) AS is_story_customer,
         nullif(trim(story_customer_id, {_T}), '') AS story_customer_id,
         CASE WHEN last_order IS NOT NULL THEN date_diff('day', last_order, r)
              ELSE date_diff('day', join_date, r) END AS recency_days,
         coalesce(frequency, 0) AS frequency, coalesce(monetary, 0) AS monetary,
         coalesce(avg_order_value, 0.0) AS avg_order_value, coalesce(total_quantity, 0) AS total_quantity,
         coalesce(avg_discount_pct, 0.0) AS avg_discount_pct, coalesce(discount_usage_rate, 0.0) AS discount_usage_rate,
         coalesce(website_orders_pct, 0.0) AS website_orders_pct, coalesce(app_orders_pct, 0.0) AS app_orders_pct,
         coalesce(whatsapp_orders_pct, 0.0) AS whatsapp_orders_pct,
         coalesce(preferred_payment_method, 'UNKNOWN') AS preferred_payment_method,
         coalesce(favorite_category, 'UNKNOWN') AS favorite_category,
         date_diff('day', join_date, r) AS customer_tenure_days,
         CASE WHEN last_order IS NOT NULL THEN date_diff('day', last_order, r) ELSE 0 END AS days_since_last_order,
         coalesce(avg_days_between_orders, 0.0) AS avg_days_between_orders,
         CASE WHEN date_diff('day', join_date, r) > 0
              THEN {_hu('coalesce(frequency, 0) * 30', "date_diff('day', join_date, r)", 3)} ELSE 0.0 END
              AS orders_per_month,
         coalesce(c.story_type, 'UNKNOWN') AS story_type, coalesce(c.journey_stage, 'UNKNOWN') AS journey_stage,
         coalesce(c.engagement_level, 'UNKNOWN') AS engagement_level,
         upper(nullif(trim(preferred_channel, {_T}), '')) AS preferred_channel,
         last_order
  FROM joined j CROSS JOIN ref LEFT JOIN cohort c USING (customer_id)
)"""

_SCORES = """
seg AS (
  SELECT *, CASE
      WHEN recency_days >= 180 THEN 'Dormant Reactivation Targets'
      WHEN persona = 'Wellness Seekers' THEN CASE WHEN frequency <= 2 THEN 'Occasional Wellness Shoppers'
           WHEN frequency < 8 THEN 'Wellness Advocates' ELSE 'Growing Wellness Customers' END
      WHEN persona = 'Seasoned Parents' THEN CASE WHEN frequency <= 2 THEN 'Occasional Parents' ELSE 'Loyal Parents' END
      WHEN persona = 'New Parents' THEN CASE WHEN frequency <= 2 THEN 'New Family Shoppers'
           ELSE 'Growing Family Shoppers' END
      WHEN persona = 'Premium Self-Care' THEN 'Premium Wellness Advocates'
      WHEN persona = 'Budget Families' THEN 'Budget Family Shoppers'
      WHEN persona = 'Dormant Customers' THEN 'Dormant Reactivation Targets'
      ELSE 'General Shoppers' END AS segment,
    CASE WHEN recency_days >= 120 OR (orders_per_month < 0.3 AND customer_tenure_days > 90)
              OR (frequency = 1 AND recency_days > 60) THEN 'HIGH'
         WHEN recency_days >= 60 OR (orders_per_month < 0.7 AND customer_tenure_days > 60) THEN 'MEDIUM'
         ELSE 'LOW' END AS churn_risk,
    (CASE WHEN monetary >= 10000 THEN 1.0 WHEN monetary >= 4000 THEN 0.5 ELSE 0.0 END
     + CASE WHEN frequency >= 8 THEN 1.0 WHEN frequency >= 4 THEN 0.5 ELSE 0.0 END
     + CASE WHEN avg_order_value >= 900 THEN 1.0 WHEN avg_order_value >= 600 THEN 0.5 ELSE 0.0 END
     + CASE WHEN orders_per_month >= 1.5 THEN 1.0 WHEN orders_per_month >= 0.7 THEN 0.5 ELSE 0.0 END
     + CASE WHEN customer_tenure_days >= 365 THEN 0.5 ELSE 0.0 END) AS clv_points
  FROM features
),
scored AS (
  SELECT *, CASE WHEN clv_points >= 3.0 THEN 'HIGH' WHEN clv_points >= 1.5 THEN 'MEDIUM' ELSE 'LOW' END AS clv_tier
  FROM seg
),
decided AS (
  SELECT *,
    CASE WHEN segment LIKE '%Dormant%' OR churn_risk = 'HIGH' THEN 'Win-back Discount'
         WHEN churn_risk = 'MEDIUM' THEN CASE WHEN clv_tier = 'HIGH' THEN 'Loyalty Reward' ELSE 'Bundle Discount' END
         WHEN clv_tier = 'HIGH' THEN 'Loyalty Reward'
         WHEN favorite_category IN ('Wellness', 'Baby Care') THEN 'Bundle Discount'
         WHEN favorite_category = 'Family Essentials' THEN 'Cross-sell Recommendation'
         WHEN clv_tier = 'MEDIUM' THEN 'Cross-sell Recommendation'
         ELSE 'New Arrival Promotion' END AS recommended_offer,
    CASE WHEN lower(trim(engagement_level, ' ' || chr(9))) = 'high' THEN 'RCS'
         WHEN preferred_channel IN ('EMAIL', 'WHATSAPP', 'SMS', 'RCS') THEN preferred_channel
         WHEN preferred_payment_method = 'UPI' THEN 'WHATSAPP'
         WHEN preferred_payment_method IN ('Credit Card', 'Debit Card', 'Net Banking') THEN 'EMAIL'
         WHEN preferred_payment_method = 'Cash' THEN 'SMS'
         WHEN persona IN ('Wellness Seekers', 'Premium Self-Care') THEN 'EMAIL'
         WHEN persona IN ('New Parents', 'Seasoned Parents') THEN 'WHATSAPP'
         WHEN persona IN ('Budget Families', 'Dormant Customers') THEN 'SMS'
         ELSE 'EMAIL' END AS recommended_channel,
    CASE WHEN story_customer_id IS NOT NULL OR clv_tier = 'HIGH' OR (churn_risk = 'HIGH' AND clv_tier = 'MEDIUM')
              THEN 'HIGH'
         WHEN churn_risk = 'HIGH' OR clv_tier = 'MEDIUM' OR monetary >= 9000 THEN 'MEDIUM'
         ELSE 'LOW' END AS campaign_priority,
    CASE WHEN segment LIKE '%Dormant%' OR churn_risk = 'HIGH' THEN 'Reactivation'
         WHEN churn_risk = 'MEDIUM' AND clv_tier = 'HIGH' THEN 'Loyalty'
         WHEN churn_risk = 'MEDIUM' THEN 'Retention'
         WHEN clv_tier = 'HIGH' THEN 'Upsell'
         WHEN clv_tier = 'MEDIUM' THEN 'Cross-sell'
         ELSE 'Awareness' END AS recommended_campaign_type
  FROM scored
),
health AS (
  SELECT *, least(greatest(50
      + CASE WHEN h_days <= 30 THEN 30 WHEN h_days <= 60 THEN 15 WHEN h_days <= 90 THEN 5
             WHEN h_days <= 120 THEN -10 ELSE -25 END
      + CASE WHEN h_orders >= 12 THEN 15 WHEN h_orders >= 6 THEN 8 ELSE 0 END
      + CASE WHEN clv_tier = 'HIGH' THEN 15 WHEN clv_tier = 'MEDIUM' THEN 8 ELSE 0 END, 0), 100) AS health_score
  FROM (SELECT *, CASE WHEN last_order IS NOT NULL THEN recency_days + 29 END AS h_days,
               CASE WHEN last_order IS NOT NULL THEN frequency END AS h_orders FROM decided)
),
banded AS (
  SELECT *, CASE WHEN health_score >= 90 THEN 'CHAMPION' WHEN health_score >= 75 THEN 'LOYAL'
                 WHEN health_score >= 60 THEN 'ENGAGED' WHEN health_score >= 35 THEN 'AT_RISK'
                 ELSE 'DORMANT' END AS health_status
  FROM health
),
staged AS (
  SELECT *, CASE WHEN h_days > 240 THEN 'LOST' WHEN h_days > 120 THEN 'HIBERNATING'
                 WHEN h_orders <= 2 AND h_days <= 60 THEN 'NEW' WHEN health_status = 'CHAMPION' THEN 'CHAMPION'
                 WHEN health_status = 'LOYAL' THEN 'LOYAL' ELSE 'ACTIVE' END AS lifecycle_stage
  FROM banded
)"""

_ANY_BUYER = f"""
ref_any AS (SELECT max(last_order) + 1 AS r FROM measures),
buyers AS (SELECT m.*, date_diff('day', last_order, r) AS recency_days FROM measures m CROSS JOIN ref_any)"""

_LEDGER = f"""
norm AS (
  SELECT trim(communication_id, {_T}) AS communication_id, trim(campaign_id, {_T}) AS campaign_id,
         upper(trim(event, {_T})) AS event, trim(event_timestamp, {_T}) AS time_text
  FROM receipt_callbacks
),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(time_text,
                 '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:?\\d{{2}})?')
            THEN (CASE WHEN regexp_matches(time_text, '(Z|[+-]\\d{{2}}:?\\d{{2}})$')
                       THEN try_cast(time_text AS TIMESTAMPTZ)
                       ELSE try_cast(time_text || 'Z' AS TIMESTAMPTZ) END) END AS ts
  FROM norm
),
ledger AS (
  SELECT DISTINCT communication_id, campaign_id, event, time_text, ts AS event_timestamp
  FROM parsed
  WHERE communication_id <> '' AND campaign_id <> '' AND event IN
        ('DISPATCHED', 'DELIVERED', 'FAILED', 'OPENED', 'READ', 'CLICKED') AND ts IS NOT NULL
),
ranked AS (
  SELECT *, CASE event WHEN 'DISPATCHED' THEN 1 WHEN 'DELIVERED' THEN 2 WHEN 'FAILED' THEN 2 WHEN 'OPENED' THEN 3
                       WHEN 'READ' THEN 4 WHEN 'CLICKED' THEN 5 END AS stage_rank
  FROM ledger
)"""


def _rates(places: int) -> str:
    return ", ".join([
        f"coalesce({_hu('100 * n_delivered', 'n_dispatched', places)}, 0.0) AS delivery_rate",
        f"coalesce({_hu('100 * (n_opened + n_read)', 'n_delivered', places)}, 0.0) AS open_rate",
        f"coalesce({_hu('100 * n_clicked', 'n_delivered', places)}, 0.0) AS click_rate",
        f"coalesce({_hu('100 * n_failed', 'n_dispatched', places)}, 0.0) AS failure_rate",
    ])


_COUNTS = ", ".join(f"count(*) FILTER (WHERE event = '{e}') AS n_{e.lower()}"
                    for e in ("DISPATCHED", "DELIVERED", "FAILED", "OPENED", "READ", "CLICKED"))

ORDER_NET_PRICE_SQL = f"""
WITH d AS (SELECT DISTINCT order_id, unit_price, quantity, discount_pct, final_price FROM order_lines),
n AS (
  SELECT trim(order_id, {_T}) AS order_id, final_price,
         CASE WHEN quantity IS NOT NULL AND discount_pct IS NOT NULL THEN
           CAST({_hu('CAST(unit_price * 100 AS BIGINT) * quantity * (100 - discount_pct)', '100', 0)} AS BIGINT) / 100
         END AS net
  FROM d
)
SELECT order_id, CAST(net AS DECIMAL(18, 2)) AS net_price, final_price,
       CASE WHEN net IS NULL THEN NULL ELSE (final_price IS NULL OR abs(final_price - net) > 0.01) END AS mismatch
FROM n"""

RFM_FEATURES_SQL = f"""
WITH {_BASE}, {_STATS}, {_ANY_BUYER}
SELECT customer_id, recency_days, frequency, monetary FROM buyers"""

ORDER_VALUE_STATS_SQL = f"""
WITH {_BASE}, {_STATS}
SELECT customer_id, avg_order_value, max_price AS max_order_value, min_price AS min_order_value, total_quantity
FROM measures"""

DISCOUNT_FEATURES_SQL = f"""
WITH {_BASE}, {_STATS}
SELECT customer_id, avg_discount_pct, discount_usage_rate FROM measures"""

CHANNEL_MIX_SQL = f"""
WITH {_BASE}, {_STATS}
SELECT customer_id, website_orders_pct, app_orders_pct, whatsapp_orders_pct FROM measures"""

PREFERRED_PAYMENT_SQL = f"""
WITH {_BASE}, {_STATS}
SELECT customer_id, preferred_payment_method FROM measures"""

CATEGORY_COUNTS_SQL = f"""
WITH {_BASE}, {_STATS}
SELECT customer_id, baby_care_orders, family_essentials_orders, wellness_orders, self_care_orders, nutrition_orders
FROM measures"""

FAVORITE_CATEGORY_SQL = f"""
WITH {_BASE}, {_STATS}
SELECT customer_id, favorite_category FROM measures"""

CUSTOMER_FEATURES_SQL = f"""
WITH {_BASE}, {_STATS}, {_FEATURES}
SELECT * EXCLUDE (preferred_channel, last_order) FROM features"""

LIFECYCLE_FEATURES_SQL = f"""
WITH {_BASE}, {_STATS}, {_FEATURES}
SELECT customer_id, customer_tenure_days, days_since_last_order, avg_days_between_orders FROM features"""

PURCHASE_VELOCITY_SQL = f"""
WITH {_BASE}, {_STATS}, {_FEATURES}
SELECT customer_id, orders_per_month FROM features"""

_SCORED = f"WITH {_BASE}, {_STATS}, {_FEATURES}, {_SCORES}"

CUSTOMER_SEGMENT_SQL = f"{_SCORED} SELECT customer_id, segment FROM staged"
CHURN_RISK_SQL = f"{_SCORED} SELECT customer_id, churn_risk FROM staged"
CLV_TIER_SQL = f"{_SCORED} SELECT customer_id, clv_points, clv_tier FROM staged"
RECOMMENDED_OFFER_SQL = f"{_SCORED} SELECT customer_id, recommended_offer FROM staged"
RECOMMENDED_CHANNEL_SQL = f"{_SCORED} SELECT customer_id, recommended_channel FROM staged"
CAMPAIGN_PRIORITY_SQL = f"{_SCORED} SELECT customer_id, campaign_priority FROM staged"
CAMPAIGN_TYPE_SQL = f"{_SCORED} SELECT customer_id, recommended_campaign_type FROM staged"
HEALTH_SCORE_SQL = f"{_SCORED} SELECT customer_id, health_score FROM staged"
HEALTH_STATUS_SQL = f"{_SCORED} SELECT customer_id, health_score, health_status FROM staged"
LIFECYCLE_STAGE_SQL = f"{_SCORED} SELECT customer_id, lifecycle_stage FROM staged"
HEALTH_DISTRIBUTION_SQL = f"""{_SCORED},
bands AS (SELECT * FROM (VALUES ('CHAMPION', 1), ('LOYAL', 2), ('ENGAGED', 3), ('AT_RISK', 4), ('DORMANT', 5))
          AS b(health_status, position))
SELECT b.health_status, count(s.customer_id) AS customers, b.position
FROM bands b LEFT JOIN staged s USING (health_status) GROUP BY b.health_status, b.position"""

LATEST_STATUS_SQL = f"""
WITH {_LEDGER}
SELECT communication_id, arg_max(event, (stage_rank, event_timestamp, event = 'FAILED')) AS status,
       max(stage_rank) AS stage_rank,
       arg_max(event_timestamp, (stage_rank, event_timestamp, event = 'FAILED')) AS status_at
FROM ranked GROUP BY communication_id"""

EVENT_DISTRIBUTION_SQL = f"""
WITH {_LEDGER}, tot AS (SELECT count(*) AS n FROM ledger)
SELECT event, count(*) AS receipts, {_hu('100 * count(*)', 'max(tot.n)', 2)} AS share_pct,
       count(DISTINCT communication_id) AS messages
FROM ledger CROSS JOIN tot GROUP BY ROLLUP (event)"""

EVENT_TRACES_SQL = f"""
WITH {_LEDGER}
SELECT communication_id, string_agg(event, ' > ' ORDER BY event_timestamp, stage_rank, event) AS path,
       count(*) AS events
FROM ranked GROUP BY communication_id"""

CAMPAIGN_FUNNEL_SQL = f"""
WITH {_LEDGER},
c AS (SELECT campaign_id, count(DISTINCT communication_id) AS total_communications, count(*) AS total_receipts,
             {_COUNTS}
      FROM ledger GROUP BY ROLLUP (campaign_id))
SELECT campaign_id, total_communications, total_receipts, {_rates(2)} FROM c"""

CHANNEL_ATTRIBUTION_SQL = f"""
WITH {_LEDGER},
m AS (SELECT trim(communication_id, {_T}) AS communication_id, min(upper(nullif(trim(channel, {_T}), ''))) AS ch
      FROM sent_messages WHERE trim(communication_id, {_T}) <> '' GROUP BY 1),
ids AS (SELECT DISTINCT communication_id FROM ledger)
SELECT communication_id,
       coalesce(m.ch, CASE WHEN starts_with(communication_id, 'COMM-CH-EMAIL-') THEN 'EMAIL'
                           WHEN starts_with(communication_id, 'COMM-CH-SMS-') THEN 'SMS'
                           WHEN starts_with(communication_id, 'COMM-CH-PUSH-') THEN 'PUSH'
                           WHEN starts_with(communication_id, 'COMM-CH-WA-') THEN 'WHATSAPP' END, 'UNKNOWN') AS channel,
       CASE WHEN m.ch IS NOT NULL THEN 'manifest'
            WHEN regexp_matches(communication_id, '^COMM-CH-(EMAIL|SMS|PUSH|WA)-') THEN 'prefix'
            ELSE 'none' END AS source
FROM ids LEFT JOIN m USING (communication_id)"""

CHANNEL_FUNNEL_SQL = f"""
WITH attribution AS ({CHANNEL_ATTRIBUTION_SQL.replace("WITH ", "WITH ", 1)}),
{_LEDGER.strip().rstrip(',')},
c AS (SELECT a.channel, count(DISTINCT l.communication_id) AS communications, {_COUNTS}
      FROM ledger l JOIN attribution a USING (communication_id) GROUP BY a.channel)
SELECT channel, communications, {_rates(2)} FROM c"""

COPURCHASE_PAIRS_SQL = f"""
WITH {_BASE},
b AS (SELECT DISTINCT customer_id, product_id FROM valid WHERE product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS customers
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id < y.product_id
GROUP BY 1, 2"""

AFFINITY_TOP_N_SQL = f"""
WITH pairs AS ({COPURCHASE_PAIRS_SQL}),
names AS (SELECT trim(product_id, {_T}) AS product_id, min(name) AS name FROM products GROUP BY 1),
both_ways AS (SELECT product_a AS product_id, product_b AS nb, customers FROM pairs
              UNION ALL SELECT product_b, product_a, customers FROM pairs),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY customers DESC, nb) AS rank FROM both_ways)
SELECT r.product_id, coalesce(a.name, r.product_id) AS product_name, r.nb AS recommended_product_id,
       coalesce(b.name, r.nb) AS recommended_product_name, r.customers AS co_purchase_count, r.rank
FROM r LEFT JOIN names a ON a.product_id = r.product_id LEFT JOIN names b ON b.product_id = r.nb
WHERE r.rank <= 3"""

SALES_SUMMARY_SQL = f"""
WITH typed AS (
  SELECT trim(customer_id, {_T}) AS customer_id, try_strptime(order_date, '%Y-%m-%d')::DATE AS order_day,
         quantity, final_price, discount_pct, upper(nullif(trim(channel, {_T}), '')) AS channel, is_story_customer
  FROM (SELECT DISTINCT order_id, customer_id, order_date, quantity, final_price, discount_pct, channel,
               is_story_customer FROM order_lines)
),
v AS (SELECT * FROM typed WHERE order_day IS NOT NULL AND quantity BETWEEN 1 AND 4),
shop AS (SELECT DISTINCT trim(customer_id, {_T}) AS customer_id, persona FROM shoppers),
j AS (SELECT v.*, s.persona FROM v LEFT JOIN shop s USING (customer_id)),
x AS (
  SELECT 'all' AS dimension, NULL::VARCHAR AS value, * FROM j
  UNION ALL SELECT 'persona', persona, * FROM j
  UNION ALL SELECT 'cohort_flag', CAST(is_story_customer AS VARCHAR), * FROM j
  UNION ALL SELECT 'channel', channel, * FROM j
)
SELECT dimension, value, count(*) AS orders, coalesce(sum(final_price), 0) AS revenue,
       coalesce({_hu('CAST(sum(final_price) * 100 AS BIGINT)', 'count(final_price) * 100', 2)}, 0.0) AS avg_order_value,
       coalesce({_hu('sum(discount_pct)', 'count(discount_pct)', 2)}, 0.0) AS avg_discount_pct,
       min(order_day) AS first_date, max(order_day) AS last_date
FROM x GROUP BY dimension, value"""

GOAL_RESOLUTION_STRATEGY_SQL = f"""
SELECT goal_id,
       CASE WHEN upper(trim(audience_strategy, {_T})) = 'CUSTOM' THEN 'CUSTOM' ELSE 'AUTO' END AS strategy,
       CASE WHEN upper(trim(audience_strategy, {_T})) = 'CUSTOM' AND audience_size >= 1 THEN audience_size END
         AS requested_size
FROM goal_requests"""

AUDIT_PRODUCTS_SQL = """
SELECT * FROM (VALUES
  ('unique_id', (SELECT count(*) - count(DISTINCT product_id) FROM products)),
  ('not_null', (SELECT count(*) FROM products WHERE product_id IS NULL OR name IS NULL OR category IS NULL
                OR subcategory IS NULL OR price IS NULL OR replenishment_days IS NULL OR is_premium IS NULL)),
  ('positive_price', (SELECT count(*) FROM products WHERE price IS NULL OR price <= 0)),
  ('category_enum', (SELECT count(*) FROM products WHERE category IS NULL OR category NOT IN
                     ('Baby Care', 'Self Care', 'Wellness', 'Family Essentials', 'Nutrition'))),
  ('premium_flag_null', (SELECT count(*) FROM products WHERE is_premium IS NULL))
) AS t(check_name, violations)"""
AUDIT_PRODUCTS_SQL = f"SELECT check_name, violations, violations = 0 AS passed FROM ({AUDIT_PRODUCTS_SQL})"

# Query name -> reference SQL, for the queries whose result plain SQL states exactly.
REFERENCE_SQL = {
    "order_net_price": ORDER_NET_PRICE_SQL,
    "rfm_features": RFM_FEATURES_SQL,
    "order_value_stats": ORDER_VALUE_STATS_SQL,
    "discount_features": DISCOUNT_FEATURES_SQL,
    "channel_mix": CHANNEL_MIX_SQL,
    "preferred_payment": PREFERRED_PAYMENT_SQL,
    "category_counts": CATEGORY_COUNTS_SQL,
    "favorite_category": FAVORITE_CATEGORY_SQL,
    "customer_features_build": CUSTOMER_FEATURES_SQL,
    "lifecycle_features": LIFECYCLE_FEATURES_SQL,
    "purchase_velocity": PURCHASE_VELOCITY_SQL,
    "customer_segment": CUSTOMER_SEGMENT_SQL,
    "churn_risk": CHURN_RISK_SQL,
    "clv_tier": CLV_TIER_SQL,
    "recommended_offer": RECOMMENDED_OFFER_SQL,
    "recommended_channel": RECOMMENDED_CHANNEL_SQL,
    "campaign_priority": CAMPAIGN_PRIORITY_SQL,
    "campaign_type": CAMPAIGN_TYPE_SQL,
    "health_score": HEALTH_SCORE_SQL,
    "health_status": HEALTH_STATUS_SQL,
    "lifecycle_stage": LIFECYCLE_STAGE_SQL,
    "health_distribution": HEALTH_DISTRIBUTION_SQL,
    "latest_status": LATEST_STATUS_SQL,
    "event_distribution": EVENT_DISTRIBUTION_SQL,
    "event_traces": EVENT_TRACES_SQL,
    "campaign_funnel": CAMPAIGN_FUNNEL_SQL,
    "channel_attribution": CHANNEL_ATTRIBUTION_SQL,
    "channel_funnel": CHANNEL_FUNNEL_SQL,
    "copurchase_pairs": COPURCHASE_PAIRS_SQL,
    "affinity_top_n": AFFINITY_TOP_N_SQL,
    "sales_summary": SALES_SUMMARY_SQL,
    "audit_products": AUDIT_PRODUCTS_SQL,
}


# ---------------------------------------------------------------- targeting

_PHRASES = """
phrases(ord, phrase, intent) AS (VALUES
  (1, 'reduce churn', 'REACTIVATION'), (2, 'win back', 'REACTIVATION'), (3, 'reactivate', 'REACTIVATION'),
  (4, 'bring back', 'REACTIVATION'), (5, 'recover inactive', 'REACTIVATION'),
  (6, 'reduce customer loss', 'REACTIVATION'), (7, 'reduce cancellations', 'REACTIVATION'),
  (8, 'inactive customers', 'REACTIVATION'), (9, 'dormant customers', 'REACTIVATION'),
  (10, 'increase retention', 'RETENTION'), (11, 'improve retention', 'RETENTION'),
  (12, 'increase repeat purchases', 'RETENTION'), (13, 'encourage repeat purchases', 'RETENTION'),
  (14, 'retain customers', 'RETENTION'), (15, 'keep customers', 'RETENTION'),
  (16, 'increase average order value', 'UPSELL'), (17, 'increase basket size', 'UPSELL'), (18, 'upsell', 'UPSELL'),
  (19, 'sell premium products', 'UPSELL'), (20, 'increase customer lifetime value', 'UPSELL'),
  (21, 'move customers to premium tiers', 'UPSELL'), (22, 'upsell premium products', 'UPSELL'),
  (23, 'encourage customers to buy higher value items', 'UPSELL'),
  (24, 'cross sell', 'CROSS_SELL'), (25, 'recommend complementary products', 'CROSS_SELL'),
  (26, 'promote related products', 'CROSS_SELL'), (27, 'product recommendations', 'CROSS_SELL'),
  (28, 'suggest related products', 'CROSS_SELL'), (29, 'cross sell relevant items', 'CROSS_SELL'),
  (30, 'reward loyal customers', 'LOYALTY'), (31, 'strengthen loyalty', 'LOYALTY'),
  (32, 'increase loyalty engagement', 'LOYALTY'), (33, 'loyalty program', 'LOYALTY'),
  (34, 'retain our best customers', 'LOYALTY'), (35, 'increase loyalty among repeat buyers', 'LOYALTY')
),
segment_phrases(ord, phrase, segment) AS (VALUES
  (1, 'new parents', 'Growing Family Shoppers'), (2, 'seasoned parents', 'Loyal Parents'),
  (3, 'wellness seekers', 'Wellness Advocates'), (4, 'premium customers', 'Premium Wellness Advocates'),
  (5, 'budget families', 'Budget Family Shoppers'), (6, 'dormant customers', 'Dormant Reactivation Targets')
),
metrics(intent, metric, strategy, default_cap) AS (VALUES
  ('REACTIVATION', 'retention_rate', 'WIN_BACK', 600), ('RETENTION', 'repeat_purchase_rate', 'NURTURE', 450),
  ('UPSELL', 'average_order_value', 'PREMIUM_PROMOTION', 250),
  ('CROSS_SELL', 'cross_sell_conversion_rate', 'RECOMMENDATION', 350),
  ('LOYALTY', 'loyalty_engagement_rate', 'REWARDS', 150)
)"""


def _tagged(text_expr: str) -> str:
    return f"""
texts AS (
  SELECT goal_id, audience_strategy, audience_size,
         trim(regexp_replace(replace(lower({text_expr}), '-', ' '), '\\s+', ' ', 'g')) AS t
  FROM goal_requests
),
hit AS (
  SELECT goal_id, arg_min(p.intent, p.ord) AS intent, arg_min(p.phrase, p.ord) AS phrase
  FROM texts JOIN phrases p ON contains(t, p.phrase) GROUP BY goal_id
),
seghit AS (
  SELECT goal_id, arg_min(s.segment, s.ord) AS segment
  FROM texts JOIN segment_phrases s ON contains(t, s.phrase) GROUP BY goal_id
),
tags AS (
  SELECT x.goal_id, x.audience_strategy, x.audience_size, coalesce(h.intent, 'MANUAL_REVIEW') AS goal_type,
         h.phrase AS matched_phrase,
         CASE WHEN h.intent IS NULL THEN 'ALL_CUSTOMERS' ELSE coalesce(s.segment, 'ALL_CUSTOMERS') END AS target_segment
  FROM texts x LEFT JOIN hit h USING (goal_id) LEFT JOIN seghit s USING (goal_id)
)"""


GOAL_INTENTS_SQL = f"""
WITH {_PHRASES}, {_tagged("goal")}
SELECT goal_id, goal_type, lower(goal_type) AS objective, m.metric AS success_metric, target_segment, matched_phrase
FROM tags LEFT JOIN metrics m ON m.intent = tags.goal_type"""

_RESOLVED = f"""{_tagged("CASE WHEN trim(coalesce(goal, ''), ' ' || chr(9)) = '' "
                        "THEN 'Win back premium customers who have gone inactive' ELSE goal END")},
resolved AS (
  SELECT goal_id, CASE WHEN goal_type = 'MANUAL_REVIEW' THEN 'RETENTION' ELSE goal_type END AS run_type,
         target_segment,
         CASE WHEN upper(trim(audience_strategy, ' ' || chr(9))) = 'CUSTOM' THEN 'CUSTOM' ELSE 'AUTO' END AS strategy,
         CASE WHEN upper(trim(audience_strategy, ' ' || chr(9))) = 'CUSTOM' AND audience_size >= 1
              THEN audience_size END AS requested_size,
         goal_type = 'MANUAL_REVIEW' AS needs_review
  FROM tags
)"""

GOAL_RESOLUTION_SQL = f"""
WITH {_PHRASES}, {_RESOLVED}
SELECT * FROM resolved"""

_AUDIENCE = f"""{_SCORED.replace("WITH ", "WITH " + _PHRASES + ",", 1)}, {_RESOLVED},
intel AS (SELECT customer_id, segment, churn_risk, clv_tier, campaign_priority, recommended_channel, recommended_offer,
                 CASE campaign_priority WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 1 END AS score
          FROM staged),
seg_sizes AS (SELECT segment, count(*) AS n FROM intel GROUP BY segment),
scope AS (
  SELECT r.*, CASE WHEN r.target_segment <> 'ALL_CUSTOMERS' AND coalesce(s.n, 0) > 0 THEN r.target_segment
                   ELSE 'ALL_CUSTOMERS' END AS effective_segment,
         r.target_segment <> 'ALL_CUSTOMERS' AND coalesce(s.n, 0) = 0 AS fell_back,
         CASE WHEN r.target_segment <> 'ALL_CUSTOMERS' AND coalesce(s.n, 0) > 0 THEN s.n
              ELSE (SELECT count(*) FROM intel) END AS scope_size
  FROM resolved r LEFT JOIN seg_sizes s ON s.segment = r.target_segment
),
eligible AS (
  SELECT g.goal_id, i.customer_id, i.score, i.campaign_priority
  FROM scope g JOIN intel i
    ON (g.effective_segment = 'ALL_CUSTOMERS' OR i.segment = g.effective_segment)
   AND CASE g.run_type
         WHEN 'REACTIVATION' THEN i.churn_risk = 'HIGH'
         WHEN 'RETENTION' THEN i.churn_risk = 'MEDIUM' AND i.campaign_priority <> 'LOW'
         WHEN 'UPSELL' THEN i.clv_tier = 'HIGH'
         WHEN 'CROSS_SELL' THEN i.clv_tier IN ('MEDIUM', 'HIGH')
         WHEN 'LOYALTY' THEN i.churn_risk = 'LOW' AND i.clv_tier = 'HIGH' END
),
caps AS (
  SELECT g.goal_id, count(e.customer_id) AS eligible,
         CASE WHEN any_value(g.requested_size) IS NOT NULL THEN any_value(g.requested_size)
              ELSE least(CASE WHEN any_value(g.target_segment) <> 'ALL_CUSTOMERS' THEN 500
                              ELSE any_value(m.default_cap) END, count(e.customer_id)) END AS cap
  FROM scope g LEFT JOIN eligible e USING (goal_id) LEFT JOIN metrics m ON m.intent = g.run_type
  GROUP BY g.goal_id
),
selected AS (
  SELECT * FROM (
    SELECT e.*, row_number() OVER (PARTITION BY e.goal_id ORDER BY e.score DESC, e.customer_id) AS rank
    FROM eligible e) s
  JOIN caps c USING (goal_id)
  WHERE s.rank <= least(c.cap, c.eligible)
)"""

AUDIENCE_SEGMENT_SCOPE_SQL = f"""
{_AUDIENCE}
SELECT goal_id, effective_segment, fell_back, scope_size FROM scope"""

AUDIENCE_ELIGIBILITY_SQL = f"""
{_AUDIENCE}
SELECT goal_id, customer_id FROM eligible"""

AUDIENCE_CAPS_SQL = f"""
{_AUDIENCE}
SELECT goal_id, eligible, cap, least(cap, eligible) AS audience_size FROM caps"""

AUDIENCE_SELECTION_SQL = f"""
{_AUDIENCE}
SELECT goal_id, customer_id, score AS selection_score, campaign_priority, rank FROM selected"""

_MODES = """
m AS (SELECT s.goal_id, i.recommended_channel, i.recommended_offer FROM selected s JOIN intel i USING (customer_id)),
ch AS (SELECT goal_id, recommended_channel AS channel FROM (
         SELECT goal_id, recommended_channel,
                row_number() OVER (PARTITION BY goal_id ORDER BY count(*) DESC, recommended_channel) AS rn
         FROM m WHERE recommended_channel IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
off AS (SELECT goal_id, recommended_offer AS offer FROM (
         SELECT goal_id, recommended_offer,
                row_number() OVER (PARTITION BY goal_id ORDER BY count(*) DESC, recommended_offer) AS rn
         FROM m WHERE recommended_offer IS NOT NULL GROUP BY 1, 2) WHERE rn = 1)"""

AUDIENCE_MODES_SQL = f"""
{_AUDIENCE},{_MODES}
SELECT goal_id, channel, offer FROM ch FULL JOIN off USING (goal_id)"""

COMMUNICATION_IDS_SQL = f"""
{_AUDIENCE},
camp AS (
  SELECT g.goal_id,
         'CAMP-' || upper(substr(sha256('marketlens|CAMPAIGN|' || g.run_type || '|' || m.strategy || '|' || g.goal_id),
                                 1, 16)) AS campaign_id
  FROM resolved g JOIN metrics m ON m.intent = g.run_type
)
SELECT s.goal_id, s.customer_id, c.campaign_id,
       'COMM-' || upper(substr(sha256('marketlens|COMMUNICATION|' || c.campaign_id || '|' || s.customer_id), 1, 20))
         AS communication_id
FROM selected s JOIN camp c USING (goal_id)"""

_SUMMARY_RECS = """
list_filter([CASE WHEN failure_rate > 20 THEN 1 END, CASE WHEN delivery_rate < 80 THEN 2 END,
             CASE WHEN failure_rate > 10 AND failure_rate <= 20 THEN 3 END, CASE WHEN open_rate < 20 THEN 4 END,
             CASE WHEN click_rate < 5 THEN 5 END, CASE WHEN delivery_rate >= 90 THEN 6 END,
             CASE WHEN open_rate >= 40 THEN 7 END, CASE WHEN click_rate > 15 THEN 8 END], lambda x: x IS NOT NULL)"""

CAMPAIGN_SUMMARY_SQL = f"""
WITH {_LEDGER},
man AS (
  SELECT trim(campaign_id, {_T}) AS campaign_id, campaign_type, nullif(trim(communication_id, {_T}), '') AS cid
  FROM sent_messages WHERE trim(campaign_id, {_T}) <> ''
),
types AS (SELECT campaign_id, campaign_type FROM (
  SELECT campaign_id, campaign_type,
         row_number() OVER (PARTITION BY campaign_id ORDER BY count(*) DESC, campaign_type) AS rn
  FROM man WHERE campaign_type IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
msgs AS (SELECT campaign_id, count(DISTINCT cid) AS messages FROM man GROUP BY 1),
led AS (SELECT campaign_id, count(*) AS receipts, {_COUNTS} FROM ledger GROUP BY 1),
r2 AS (SELECT campaign_id, receipts, {_rates(2)} FROM led),
r1 AS (SELECT campaign_id, delivery_rate AS d1, open_rate AS o1, click_rate AS c1, failure_rate AS f1
       FROM (SELECT campaign_id, {_rates(1)} FROM led)),
ids AS (SELECT campaign_id FROM msgs UNION SELECT campaign_id FROM led)
SELECT ids.campaign_id, types.campaign_type, coalesce(msgs.messages, 0) AS messages,
       coalesce(r2.receipts, 0) AS receipts,
       coalesce(r1.d1, 0.0) AS delivery_rate, coalesce(r1.o1, 0.0) AS open_rate,
       coalesce(r1.c1, 0.0) AS click_rate, coalesce(r1.f1, 0.0) AS failure_rate,
       CASE WHEN coalesce(r2.receipts, 0) = 0 THEN []::INTEGER[]
            WHEN len({_SUMMARY_RECS}) = 0 THEN [0]
            ELSE {_SUMMARY_RECS} END AS recommendations
FROM ids LEFT JOIN types USING (campaign_id) LEFT JOIN msgs USING (campaign_id)
     LEFT JOIN r1 USING (campaign_id) LEFT JOIN r2 USING (campaign_id)"""

REFERENCE_SQL.update({
    "goal_intents": GOAL_INTENTS_SQL,
    "goal_resolution": GOAL_RESOLUTION_SQL,
    "audience_segment_scope": AUDIENCE_SEGMENT_SCOPE_SQL,
    "audience_eligibility": AUDIENCE_ELIGIBILITY_SQL,
    "audience_caps": AUDIENCE_CAPS_SQL,
    "audience_selection": AUDIENCE_SELECTION_SQL,
    "audience_modes": AUDIENCE_MODES_SQL,
    "communication_ids": COMMUNICATION_IDS_SQL,
    "campaign_summary": CAMPAIGN_SUMMARY_SQL,
})


# ---------------------------------------------------------------- showcase cohort and customer profile

_COHORT = CohortPlan()
_PERSONA_LIST = ", ".join("'" + p[0] + "'" for p in _COHORT.personas)

COHORT_SAMPLE_SQL = f"""
WITH pool AS (
  SELECT DISTINCT trim(customer_id, {_T}) AS customer_id, persona FROM shoppers WHERE persona IN ({_PERSONA_LIST})
),
hashed AS (
  SELECT persona, customer_id,
         ('0x' || substr(sha256('{_COHORT.salt}|' || customer_id), 1, 8))::UBIGINT / 4294967296.0 AS h
  FROM pool
)
SELECT persona, customer_id, rank::INTEGER AS rank, h FROM (
  SELECT *, row_number() OVER (PARTITION BY persona ORDER BY h, customer_id) AS rank FROM hashed)
WHERE rank <= {_COHORT.members_per_persona}"""

COHORT_FLAG_MERGE_SQL = f"""
WITH members AS (
  SELECT trim(customer_id, {_T}) AS customer_id, min(nullif(trim(story_customer_id, {_T}), '')) AS sid
  FROM showcase_cohort GROUP BY 1
),
shop AS (
  SELECT DISTINCT trim(customer_id, {_T}) AS customer_id, * EXCLUDE (customer_id, is_story_customer, story_customer_id)
  FROM shoppers
)
SELECT s.customer_id, m.customer_id IS NOT NULL AS is_story_customer, m.sid AS story_customer_id
FROM shop s LEFT JOIN members m USING (customer_id)"""

CUSTOMER_PROFILE_SQL = f"""
WITH shop AS (
  SELECT DISTINCT trim(customer_id, {_T}) AS customer_id, persona, gender, preferred_channel, source, join_date, city
  FROM shoppers
),
tot AS (SELECT count(*) AS n, min(join_date) AS first_day, max(join_date) AS last_day FROM shop),
dims AS (
  SELECT 'persona' AS dimension, persona AS value FROM shop
  UNION ALL SELECT 'gender', gender FROM shop
  UNION ALL SELECT 'preferred_channel', upper(nullif(trim(preferred_channel, {_T}), '')) FROM shop
  UNION ALL SELECT 'source', source FROM shop
  UNION ALL SELECT 'join_month', strftime(join_date, '%Y-%m') FROM shop
),
counts AS (
  SELECT dimension, value, count(*) AS customers FROM dims GROUP BY ALL
  UNION ALL
  SELECT * FROM (SELECT 'city', city, count(*) AS customers FROM shop WHERE city IS NOT NULL
                 GROUP BY city ORDER BY customers DESC, city LIMIT 10)
)
SELECT dimension, value, customers, coalesce({_hu("customers * 100", "(SELECT n FROM tot)", 2)}, 0.0) AS share_pct
FROM counts
UNION ALL
SELECT 'join_date', CAST(first_day AS VARCHAR) || '..' || CAST(last_day AS VARCHAR), n, 100.0 FROM tot"""

REFERENCE_SQL.update({
    "cohort_sample": COHORT_SAMPLE_SQL,
    "cohort_flag_merge": COHORT_FLAG_MERGE_SQL,
    "customer_profile": CUSTOMER_PROFILE_SQL,
})


# ---------------------------------------------------------------- ledger and summaries of the customer tables

RECEIPT_LEDGER_INGEST_SQL = f"""
WITH {_LEDGER}
SELECT DISTINCT 'RCPT-' || upper(substr(sha256('{Namespaces().keys}|RECEIPT|' || communication_id || '|' || campaign_id
                                               || '|' || event || '|' || time_text), 1, 20)) AS receipt_id,
       communication_id, campaign_id, event, event_timestamp
FROM ledger"""

TOP_FAVORITE_CATEGORIES_SQL = f"""
WITH {_BASE}, {_STATS}, {_FEATURES},
tot AS (SELECT count(*) AS n FROM features),
top AS (SELECT favorite_category, count(*) AS customers FROM features WHERE favorite_category <> 'UNKNOWN'
        GROUP BY 1 ORDER BY customers DESC, favorite_category LIMIT 5)
SELECT favorite_category, customers, coalesce({_hu("customers * 100", "(SELECT n FROM tot)", 2)}, 0.0) AS share_pct,
       CAST(row_number() OVER (ORDER BY customers DESC, favorite_category) AS INTEGER) AS rank
FROM top"""

INTELLIGENCE_DISTRIBUTION_SQL = f"""{_SCORED},
labels AS (
  SELECT 'segment' AS column_name, segment AS value FROM staged
  UNION ALL SELECT 'churn_risk', churn_risk FROM staged
  UNION ALL SELECT 'clv_tier', clv_tier FROM staged
  UNION ALL SELECT 'recommended_offer', recommended_offer FROM staged
  UNION ALL SELECT 'recommended_channel', recommended_channel FROM staged
  UNION ALL SELECT 'campaign_priority', campaign_priority FROM staged
),
counts AS (SELECT column_name, value, count(*) AS customers FROM labels GROUP BY ALL)
SELECT column_name, value, customers,
       coalesce({_hu("customers * 100", "(SELECT count(*) FROM staged)", 2)}, 0.0) AS share_pct
FROM counts"""

FEATURE_SUMMARY_SQL = f"""
WITH {_BASE}, {_STATS}, {_FEATURES}
SELECT count(*) AS customers, count(*) FILTER (WHERE frequency > 0) AS buyers,
       count(story_customer_id) AS cohort_members,
       {_hu("sum(recency_days) FILTER (WHERE frequency > 0)", "count(*) FILTER (WHERE frequency > 0)", 2)}
         AS avg_recency_days,
       {_hu("sum(frequency) FILTER (WHERE frequency > 0)", "count(*) FILTER (WHERE frequency > 0)", 2)}
         AS avg_frequency,
       {_hu("sum(CAST(monetary * 100 AS BIGINT)) FILTER (WHERE frequency > 0)",
            "100 * count(*) FILTER (WHERE frequency > 0)", 2)} AS avg_monetary,
       {_hu("sum(CAST(orders_per_month * 1000 AS BIGINT)) FILTER (WHERE frequency > 0)",
            "1000 * count(*) FILTER (WHERE frequency > 0)", 2)} AS avg_orders_per_month,
       {_hu("sum(customer_tenure_days)", "count(*)", 2)} AS avg_tenure_days
FROM features"""

REFERENCE_SQL.update({
    "receipt_ledger_ingest": RECEIPT_LEDGER_INGEST_SQL,
    "top_favorite_categories": TOP_FAVORITE_CATEGORIES_SQL,
    "intelligence_distribution": INTELLIGENCE_DISTRIBUTION_SQL,
    "feature_summary": FEATURE_SUMMARY_SQL,
})


# ---------------------------------------------------------------- dispatch gate, audience profile, nested affinity

DISPATCH_GATE_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM sent_messages),
gated AS (
  SELECT communication_id, campaign_id, customer_id, upper(nullif(trim(channel, {_T}), '')) AS channel,
         CASE WHEN nullif(trim(communication_id, {_T}), '') IS NULL THEN 'BLANK_ID'
              WHEN nullif(trim(customer_id, {_T}), '') IS NULL THEN 'BLANK_CUSTOMER'
              WHEN coalesce(upper(nullif(trim(channel, {_T}), '')) IN ('EMAIL', 'SMS', 'PUSH', 'WHATSAPP'), false) = false
                THEN 'BAD_CHANNEL' END AS reject_reason
  FROM rows
)
SELECT *, reject_reason IS NULL AS sendable FROM gated"""

AUDIENCE_PROFILE_SQL = f"""
{_AUDIENCE},
mem AS (SELECT s.goal_id, i.segment, s.campaign_priority FROM selected s LEFT JOIN intel i USING (customer_id)),
dims AS (SELECT goal_id, 'segment' AS dimension, segment AS value FROM mem
         UNION ALL SELECT goal_id, 'priority', campaign_priority FROM mem)
SELECT r.goal_id, 'total' AS dimension, CAST(NULL AS VARCHAR) AS value, count(m.goal_id) AS members
FROM resolved r LEFT JOIN mem m USING (goal_id) GROUP BY r.goal_id
UNION ALL
SELECT goal_id, dimension, value, count(*) AS members FROM dims GROUP BY ALL"""

AFFINITY_NESTED_SQL = f"""
SELECT product_id, product_name,
       list({{'rank': CAST(rank AS INTEGER), 'product_id': recommended_product_id,
              'product_name': recommended_product_name, 'co_purchase_count': CAST(co_purchase_count AS BIGINT)}}
            ORDER BY rank) AS neighbours
FROM ({AFFINITY_TOP_N_SQL}) top
GROUP BY product_id, product_name"""

REFERENCE_SQL.update({
    "dispatch_gate": DISPATCH_GATE_SQL,
    "audience_profile": AUDIENCE_PROFILE_SQL,
    "affinity_nested": AFFINITY_NESTED_SQL,
})


# ---------------------------------------------------------------- recommendations, history and measurement audits

_REC_TEXT = "CASE code " + " ".join(
    "WHEN {} THEN '{}'".format(code, text.replace("'", "''")) for code, text in RECOMMENDATION_TEXTS.items()) + " END"

FUNNEL_RECOMMENDATIONS_SQL = f"""
WITH scoped AS (
  SELECT 'campaign' AS scope, coalesce(campaign_id, 'ALL') AS scope_key, delivery_rate, open_rate, click_rate,
         failure_rate
  FROM ({CAMPAIGN_FUNNEL_SQL}) cf
  UNION ALL
  SELECT 'channel', channel, delivery_rate, open_rate, click_rate, failure_rate FROM ({CHANNEL_FUNNEL_SQL}) hf
),
coded AS (
  SELECT scope, scope_key, CASE WHEN len({_SUMMARY_RECS}) = 0 THEN [0] ELSE {_SUMMARY_RECS} END AS codes
  FROM scoped
),
exploded AS (
  SELECT scope, scope_key, CAST(generate_subscripts(codes, 1) AS INTEGER) AS position, unnest(codes) AS code
  FROM coded
)
SELECT scope, scope_key, position, CAST(code AS INTEGER) AS code, {_REC_TEXT} AS text FROM exploded"""

CAMPAIGN_HISTORY_SQL = f"""
WITH {_LEDGER},
man AS (
  SELECT trim(campaign_id, {_T}) AS campaign_id, campaign_type, nullif(trim(communication_id, {_T}), '') AS cid,
         created_at
  FROM sent_messages WHERE trim(campaign_id, {_T}) <> ''
),
types AS (SELECT campaign_id, campaign_type FROM (
  SELECT campaign_id, campaign_type,
         row_number() OVER (PARTITION BY campaign_id ORDER BY count(*) DESC, campaign_type) AS rn
  FROM man WHERE campaign_type IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
msgs AS (SELECT campaign_id, count(DISTINCT cid) AS messages, min(created_at) AS first_created_at FROM man GROUP BY 1),
led AS (SELECT campaign_id, count(*) AS receipts, {_COUNTS} FROM ledger GROUP BY 1),
r1 AS (SELECT campaign_id, receipts, delivery_rate FROM (SELECT campaign_id, receipts, {_rates(1)} FROM led))
SELECT msgs.campaign_id, types.campaign_type, first_created_at, messages, coalesce(r1.receipts, 0) AS receipts,
       coalesce(r1.delivery_rate, 0.0) AS delivery_rate
FROM msgs LEFT JOIN types USING (campaign_id) LEFT JOIN r1 USING (campaign_id)
WHERE first_created_at IS NOT NULL"""

AUDIT_MANIFEST_SQL = f"""
WITH agg AS (
  SELECT campaign_id,
         count(*) - count(DISTINCT communication_id) AS duplicate_id,
         count(*) - count(DISTINCT customer_id) AS duplicate_customer,
         count(*) FILTER (WHERE nullif(trim(communication_id, {_T}), '') IS NULL) AS blank_id,
         count(*) FILTER (WHERE (status = 'CREATED') IS NOT TRUE) AS not_created,
         count(*) FILTER (WHERE (retry_count = 0) IS NOT TRUE) AS retried
  FROM sent_messages GROUP BY campaign_id
)
SELECT campaign_id, check_name, violations, violations = 0 AS passed
FROM agg UNPIVOT (violations FOR check_name IN (duplicate_id, duplicate_customer, blank_id, not_created, retried))"""

AUDIT_RECEIPTS_SQL = f"""
WITH led AS ({RECEIPT_LEDGER_INGEST_SQL}),
sent AS (SELECT DISTINCT nullif(trim(communication_id, {_T}), '') AS communication_id FROM sent_messages
         WHERE nullif(trim(communication_id, {_T}), '') IS NOT NULL),
agg AS (
  SELECT
    (SELECT count(*) FROM led WHERE nullif(trim(receipt_id, {_T}), '') IS NULL
        OR nullif(trim(communication_id, {_T}), '') IS NULL OR nullif(trim(campaign_id, {_T}), '') IS NULL
        OR nullif(trim(event, {_T}), '') IS NULL OR event_timestamp IS NULL) AS blank_field,
    (SELECT count(*) FROM led WHERE (event IN ('DISPATCHED', 'DELIVERED', 'FAILED', 'OPENED', 'READ', 'CLICKED'))
        IS NOT TRUE) AS invalid_event,
    (SELECT count(*) - count(DISTINCT receipt_id) FROM led) AS duplicate_receipt_id,
    (SELECT count(*) FROM sent WHERE communication_id NOT IN
        (SELECT communication_id FROM led WHERE event = 'DISPATCHED')) AS undispatched,
    (SELECT count(DISTINCT communication_id) FROM led WHERE communication_id NOT IN
        (SELECT communication_id FROM sent)) AS unknown_message
)
SELECT check_name, violations, violations = 0 AS passed
FROM agg UNPIVOT (violations FOR check_name IN (blank_field, invalid_event, duplicate_receipt_id, undispatched,
                                                 unknown_message))"""

REFERENCE_SQL.update({
    "funnel_recommendations": FUNNEL_RECOMMENDATIONS_SQL,
    "campaign_history": CAMPAIGN_HISTORY_SQL,
    "audit_manifest": AUDIT_MANIFEST_SQL,
    "audit_receipts": AUDIT_RECEIPTS_SQL,
})

_MEASURES = ("recency_days", "frequency", "monetary", "avg_order_value", "total_quantity", "avg_discount_pct",
             "customer_tenure_days", "days_since_last_order", "avg_days_between_orders", "orders_per_month")
_SHARES = ("website_orders_pct", "app_orders_pct", "whatsapp_orders_pct")

AUDIT_FEATURES_SQL = f"""
WITH {_BASE}, {_STATS}, {_FEATURES},
agg AS (
  SELECT abs((SELECT count(DISTINCT trim(customer_id, {_T})) FROM shoppers) - count(DISTINCT customer_id))
           AS one_row_per_customer,
         count(*) FILTER (WHERE {" OR ".join(f"coalesce({m} < 0, false)" for m in _MEASURES)}) AS negative_measure,
         count(*) FILTER (WHERE {" OR ".join(f"NOT coalesce({s} BETWEEN 0 AND 1, false)"
                                             for s in (*_SHARES, "discount_usage_rate"))}) AS share_range,
         count(*) FILTER (WHERE frequency > 0 AND ({" OR ".join(f"{s} > 0" for s in _SHARES)})
                          AND abs({" + ".join(_SHARES)} - 1) > 0.01) AS share_sum
  FROM features
)
SELECT check_name, violations, violations = 0 AS passed
FROM agg UNPIVOT (violations FOR check_name IN (one_row_per_customer, negative_measure, share_range, share_sum))"""

REFERENCE_SQL["audit_features"] = AUDIT_FEATURES_SQL

_TYPE_PERSONA = ", ".join("('{}', '{}')".format(p[1], p[0]) for p in _COHORT.personas)

AUDIT_COHORT_SQL = f"""
WITH c AS (SELECT trim(customer_id, {_T}) AS customer_id, * EXCLUDE (customer_id) FROM showcase_cohort),
tp(story_type, _persona) AS (VALUES {_TYPE_PERSONA}),
shop AS (SELECT DISTINCT trim(customer_id, {_T}) AS customer_id, persona, is_story_customer FROM shoppers),
j AS (
  SELECT c.*, tp._persona, s.persona, s.customer_id IS NOT NULL AS _known
  FROM c LEFT JOIN tp USING (story_type) LEFT JOIN shop s USING (customer_id)
),
sizes AS (SELECT story_type, count(*) AS n FROM c GROUP BY story_type),
members AS (SELECT DISTINCT customer_id FROM c),
agg AS (
  SELECT count(*) - count(DISTINCT story_customer_id) AS unique_story_id,
         count(*) - count(DISTINCT customer_id) AS unique_customer,
         (SELECT count(*) FROM sizes WHERE n <> (SELECT max(n) FROM sizes)) AS equal_quotas,
         count(*) FILTER (WHERE (persona = _persona) IS NOT TRUE) AS persona_fits_type,
         count(*) FILTER (WHERE (engagement_level IN ('High', 'Medium', 'Low')) IS NOT TRUE) AS engagement_enum,
         count(*) FILTER (WHERE (length(trim(story_summary)) > 0) IS NOT TRUE) AS blank_summary,
         count(*) FILTER (WHERE NOT _known) AS unknown_customer,
         (SELECT count(*) FILTER (WHERE coalesce(s.is_story_customer, false) AND m.customer_id IS NULL)
                 + count(*) FILTER (WHERE m.customer_id IS NOT NULL AND NOT coalesce(s.is_story_customer, false))
          FROM shop s FULL OUTER JOIN members m ON s.customer_id = m.customer_id) AS flag_agrees
  FROM j
)
SELECT check_name, violations, violations = 0 AS passed
FROM agg UNPIVOT (violations FOR check_name IN (unique_story_id, unique_customer, equal_quotas, persona_fits_type,
                                                 engagement_enum, blank_summary, unknown_customer, flag_agrees))"""

REFERENCE_SQL["audit_cohort"] = AUDIT_COHORT_SQL


# ---------------------------------------------------------------- customer and order audits over the raw tables

def _quoted(values) -> str:
    return ", ".join("'{}'".format(v) for v in values)


_AGE_OK = "CASE persona " + " ".join(
    f"WHEN '{p}' THEN age BETWEEN {lo} AND {hi}" for p, (lo, hi) in PERSONA_AGE_RANGE.items()) + " END"

AUDIT_CUSTOMERS_SQL = f"""
WITH agg AS (
  SELECT count(*) - count(DISTINCT customer_id) AS unique_id,
         count(email) - count(DISTINCT email) AS unique_email,
         count(phone) - count(DISTINCT phone) AS unique_phone,
         count(*) FILTER (WHERE regexp_matches(customer_id, '^CUST\\d{{5,10}}$') IS NOT TRUE) AS id_pattern,
         count(*) FILTER (WHERE regexp_matches(phone, '^[6789]\\d{{9}}$') IS NOT TRUE) AS phone_pattern,
         count(*) FILTER (WHERE regexp_matches(customer_since_month, '^\\d{{4}}-\\d{{2}}$') IS NOT TRUE) AS month_pattern,
         count(*) FILTER (WHERE {" OR ".join(f"{c} IS NULL" for c in SCHEMAS["shoppers"].fieldNames())}) AS not_null,
         count(*) FILTER (WHERE (persona IN ({_quoted(PERSONAS)})) IS NOT TRUE) AS persona_enum,
         count(*) FILTER (WHERE (preferred_channel IN ({_quoted(CONTACT_CHANNELS)})) IS NOT TRUE) AS channel_enum,
         count(*) FILTER (WHERE (source IN ({_quoted(ACQUISITION_SOURCES)})) IS NOT TRUE) AS source_enum,
         count(*) FILTER (WHERE ({_AGE_OK}) IS NOT TRUE) AS age_range
  FROM shoppers
)
SELECT check_name, violations, violations = 0 AS passed
FROM agg UNPIVOT (violations FOR check_name IN (unique_id, unique_email, unique_phone, id_pattern, phone_pattern,
                                                 month_pattern, not_null, persona_enum, channel_enum, source_enum,
                                                 age_range))"""

_NET_CENTS = _hu("CAST(unit_price * 100 AS BIGINT) * quantity * (100 - discount_pct)", "100", 0)

AUDIT_ORDERS_SQL = f"""
WITH lines AS (
  SELECT trim(order_id, {_T}) AS order_id, trim(customer_id, {_T}) AS customer_id,
         trim(product_id, {_T}) AS product_id, try_strptime(order_date, '%Y-%m-%d')::DATE AS order_day,
         quantity, discount_pct, unit_price, final_price, payment_method, channel, is_story_customer,
         nullif(trim(story_customer_id, {_T}), '') AS sid,
         CASE WHEN quantity IS NOT NULL AND discount_pct IS NOT NULL THEN CAST({_NET_CENTS} AS BIGINT) END AS net_cents
  FROM order_lines
),
shop AS (
  SELECT customer_id, join_date AS _join, is_story_customer AS _flag, nullif(trim(story_customer_id, {_T}), '') AS _sid
  FROM (SELECT DISTINCT trim(customer_id, {_T}) AS customer_id, join_date, is_story_customer, story_customer_id
        FROM shoppers)
),
prods AS (SELECT DISTINCT trim(product_id, {_T}) AS product_id FROM products),
j AS (
  SELECT l.*, s._join, s._flag, s._sid, s.customer_id IS NOT NULL AS _shopper, p.product_id IS NOT NULL AS _product
  FROM lines l LEFT JOIN shop s ON s.customer_id = l.customer_id LEFT JOIN prods p ON p.product_id = l.product_id
),
agg AS (
  SELECT CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS non_empty,
         count(*) - count(DISTINCT order_id) AS unique_id,
         count(*) FILTER (WHERE NOT _shopper) AS customer_fk,
         count(*) FILTER (WHERE NOT _product) AS product_fk,
         count(*) FILTER (WHERE (order_day >= _join) IS NOT TRUE) AS before_join,
         count(*) FILTER (WHERE (quantity BETWEEN {QUANTITY_RANGE[0]} AND {QUANTITY_RANGE[1]}) IS NOT TRUE)
           AS quantity_range,
         count(*) FILTER (WHERE (discount_pct IN ({", ".join(str(d) for d in DISCOUNT_STEPS)})) IS NOT TRUE)
           AS discount_set,
         count(*) FILTER (WHERE (unit_price > 0 AND final_price > 0) IS NOT TRUE) AS positive_price,
         count(*) FILTER (WHERE (abs(CAST(final_price * 100 AS BIGINT) - net_cents) <= 1) IS NOT TRUE) AS price_formula,
         count(*) FILTER (WHERE (trim(payment_method, {_T}) IN ({_quoted(PAYMENT_METHODS)})) IS NOT TRUE)
           AS payment_enum,
         count(*) FILTER (WHERE (upper(nullif(trim(channel, {_T}), '')) IN ({_quoted(ORDER_CHANNELS)})) IS NOT TRUE)
           AS channel_enum,
         count(*) FILTER (WHERE (is_story_customer = CAST(_flag AS INTEGER)) IS NOT TRUE) AS flag_matches_shopper,
         count(*) FILTER (WHERE (sid IS NOT DISTINCT FROM _sid AND _shopper) IS NOT TRUE) AS cohort_id_matches,
         count(*) FILTER (WHERE (CASE WHEN is_story_customer = 1 THEN sid IS NOT NULL
                                      ELSE is_story_customer IS NOT NULL END) IS NOT TRUE) AS flag_needs_id,
         count(*) FILTER (WHERE (order_day BETWEEN DATE '{ORDER_WINDOW[0]}' AND DATE '{ORDER_WINDOW[1]}') IS NOT TRUE)
           AS date_window
  FROM j
)
SELECT check_name, violations, violations = 0 AS passed
FROM agg UNPIVOT (violations FOR check_name IN (non_empty, unique_id, customer_fk, product_fk, before_join,
                                                 quantity_range, discount_set, positive_price, price_formula,
                                                 payment_enum, channel_enum, flag_matches_shopper, cohort_id_matches,
                                                 flag_needs_id, date_window))"""

REFERENCE_SQL.update({"audit_customers": AUDIT_CUSTOMERS_SQL, "audit_orders": AUDIT_ORDERS_SQL})


# ---------------------------------------------------------------- exact round trips and cohort attributes

_LAYOUT = ", ".join(
    "('{}', '{}', '{}', '{}', '{}', [{}], {})".format(p, t, s, a, b, _quoted(cycle), i * _COHORT.members_per_persona)
    for i, (p, t, s, a, b, cycle) in enumerate(_COHORT.personas))

COHORT_ATTRIBUTES_SQL = f"""
WITH sample AS ({COHORT_SAMPLE_SQL}),
layout(persona, story_type, journey_stage, primary_category_interest, secondary_category_interest, cycle, "offset")
  AS (VALUES {_LAYOUT})
SELECT 'SC' || lpad(CAST("offset" + rank AS VARCHAR), 3, '0') AS story_customer_id, customer_id, story_type,
       journey_stage, primary_category_interest, secondary_category_interest,
       cycle[((rank - 1) % len(cycle)) + 1] AS engagement_level
FROM sample JOIN layout USING (persona)"""

TABLE_CSV_EXPORT_SQL = f"""
WITH d AS (SELECT DISTINCT order_id, customer_id, order_date, product_id, quantity, final_price FROM order_lines),
t AS (
  SELECT trim(order_id, {_T}) AS order_id, trim(customer_id, {_T}) AS customer_id, trim(product_id, {_T}) AS product_id,
         try_strptime(order_date, '%Y-%m-%d')::DATE AS order_day, quantity, final_price
  FROM d
)
SELECT order_id, customer_id, strftime(order_day, '%Y-%m-%d') AS order_date, product_id,
       CAST(final_price AS VARCHAR) AS final_price
FROM t
WHERE order_day IS NOT NULL AND quantity BETWEEN {QUANTITY_RANGE[0]} AND {QUANTITY_RANGE[1]}
  AND customer_id IN (SELECT trim(customer_id, {_T}) FROM shoppers)"""

REFERENCE_SQL.update({
    "receipt_ledger_roundtrip": RECEIPT_LEDGER_INGEST_SQL,
    "manifest_csv_roundtrip": "SELECT * FROM sent_messages",
    "affinity_json_roundtrip": AFFINITY_NESTED_SQL,
    "cohort_attributes": COHORT_ATTRIBUTES_SQL,
    "table_csv_export": TABLE_CSV_EXPORT_SQL,
})

AUDIENCE_EXPORT_SQL = f"""
{_AUDIENCE}
SELECT r.run_type AS goal_type, s.goal_id, s.customer_id, CAST(s.score AS INTEGER) AS selection_score,
       s.campaign_priority
FROM selected s JOIN resolved r USING (goal_id)"""

REFERENCE_SQL.update({
    "product_affinity_build": AFFINITY_TOP_N_SQL,
    "audience_export": AUDIENCE_EXPORT_SQL,
})

_SHOPPER_LINES = f"{_BASE}, bought AS (SELECT * FROM valid WHERE customer_id IN (SELECT customer_id FROM shop))"

RETENTION_COHORTS_SQL = f"""
WITH {_SHOPPER_LINES},
monthly AS (SELECT customer_id, date_trunc('month', order_day) AS month, sum(final_price) AS revenue
            FROM bought GROUP BY 1, 2),
firsts AS (SELECT customer_id, min(month) AS first_month FROM monthly GROUP BY 1),
sizes AS (SELECT first_month, count(*) AS customers FROM firsts GROUP BY 1),
grid AS (SELECT first_month, customers, unnest(generate_series(first_month, (SELECT max(month) FROM monthly),
                                                               INTERVAL 1 MONTH)) AS month FROM sizes),
cells AS (SELECT first_month, month, count(*) AS active, sum(revenue) AS revenue
          FROM monthly JOIN firsts USING (customer_id) GROUP BY 1, 2)
SELECT strftime(first_month, '%Y-%m') AS first_month, date_diff('month', first_month, month) AS months_since, customers,
       coalesce(active, 0) AS active, {_hu('100 * coalesce(active, 0)', 'customers', 2)} AS retention_rate,
       coalesce(revenue, 0) AS revenue
FROM grid LEFT JOIN cells USING (first_month, month)"""

REPLENISHMENT_DUE_SQL = f"""
WITH {_SHOPPER_LINES},
latest AS (SELECT customer_id, product_id, max(order_day) AS last_order_date FROM bought GROUP BY 1, 2),
due AS (SELECT l.*, last_order_date + replenishment_days AS due_date
        FROM latest l JOIN products p ON l.product_id = trim(p.product_id, {_T}) WHERE replenishment_days IS NOT NULL),
today AS (SELECT max(order_day) + 1 AS r FROM bought)
SELECT customer_id, product_id, last_order_date, due_date, date_diff('day', due_date, r) AS days_overdue,
       due_date <= r AS is_due
FROM due CROSS JOIN today"""

CAMPAIGN_CONVERSIONS_SQL = f"""
WITH {_SHOPPER_LINES}, {_LEDGER},
received AS (SELECT communication_id, min(event_timestamp) AS at FROM ledger WHERE event = 'DELIVERED' GROUP BY 1),
sent AS (SELECT communication_id, campaign_id, customer_id FROM (
  SELECT *, row_number() OVER (PARTITION BY communication_id ORDER BY created_at, campaign_id, customer_id) AS rn
  FROM (SELECT trim(communication_id, {_T}) AS communication_id, trim(campaign_id, {_T}) AS campaign_id,
               trim(customer_id, {_T}) AS customer_id, created_at FROM sent_messages)) WHERE rn = 1),
delivered AS (SELECT * FROM sent JOIN received USING (communication_id)),
credited AS (SELECT * FROM (
  SELECT b.order_id, b.customer_id, b.final_price, d.campaign_id,
         row_number() OVER (PARTITION BY b.line ORDER BY d.at DESC, d.communication_id) AS rn
  FROM (SELECT *, row_number() OVER () AS line FROM bought) b JOIN delivered d
    ON b.customer_id = d.customer_id AND date_diff('day', d.at::DATE, b.order_day) BETWEEN 0 AND 14) WHERE rn = 1),
sales AS (SELECT campaign_id, count(DISTINCT customer_id) AS converted, count(*) AS order_lines,
                 sum(final_price) AS revenue FROM credited GROUP BY 1),
reach AS (SELECT campaign_id, count(DISTINCT customer_id) AS reached FROM delivered GROUP BY 1)
SELECT campaign_id, reached, coalesce(converted, 0) AS converted, coalesce(order_lines, 0) AS order_lines,
       coalesce(revenue, 0) AS revenue, {_hu('100 * coalesce(converted, 0)', 'reached', 2)} AS conversion_rate
FROM reach LEFT JOIN sales USING (campaign_id)"""

CUSTOMER_RECOMMENDATIONS_SQL = f"""
WITH {_BASE},
baskets AS (SELECT DISTINCT customer_id, product_id FROM valid WHERE product_id IS NOT NULL),
together AS (SELECT a.product_id AS owned, b.product_id, count(*) AS customers
             FROM baskets a JOIN baskets b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY 1, 2),
scores AS (SELECT customer_id, t.product_id, sum(customers) AS score
           FROM baskets b JOIN together t ON b.product_id = t.owned
           WHERE customer_id IN (SELECT customer_id FROM shop) GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS rank
           FROM scores s JOIN prod USING (product_id)
           WHERE NOT EXISTS (SELECT 1 FROM baskets b WHERE b.customer_id = s.customer_id AND b.product_id = s.product_id))
SELECT customer_id, product_id, coalesce(name, product_id) AS product_name, score, rank FROM ranked WHERE rank <= 3"""

REFERENCE_SQL.update({
    "retention_cohorts": RETENTION_COHORTS_SQL,
    "replenishment_due": REPLENISHMENT_DUE_SQL,
    "campaign_conversions": CAMPAIGN_CONVERSIONS_SQL,
    "customer_recommendations": CUSTOMER_RECOMMENDATIONS_SQL,
})

# The summary of each goal but for the campaign's name.
GOAL_SUMMARY_SQL = f"""
{_AUDIENCE},{_MODES},
callbacks AS (
  SELECT DISTINCT goal_id, recipient_no, upper(trim(event, {_T})) AS event, event_at FROM goal_callbacks
  WHERE upper(trim(event, {_T})) IN ('DISPATCHED', 'DELIVERED', 'FAILED', 'OPENED', 'READ', 'CLICKED')
    AND event_at IS NOT NULL
),
counts AS (SELECT c.goal_id, count(*) AS receipts, {_COUNTS}
           FROM callbacks c JOIN selected s ON s.goal_id = c.goal_id AND s.rank = c.recipient_no GROUP BY 1),
measured AS (SELECT goal_id, receipts, {_rates(2)} FROM counts),
advised AS (SELECT *, {_SUMMARY_RECS} AS codes FROM measured),
sent AS (SELECT goal_id, count(*) AS messages FROM selected GROUP BY 1)
SELECT q.goal_id, q.goal, lower(t.goal_type) AS objective,
       CASE WHEN a.receipts > 0 THEN 'SUCCESS' ELSE 'PARTIAL_SUCCESS' END AS status,
       CASE WHEN sent.messages > 0 THEN m.strategy END AS campaign_type, ch.channel,
       least(caps.cap, caps.eligible) AS audience_size, coalesce(sent.messages, 0) AS messages,
       coalesce(a.receipts, 0) AS receipts,
       {", ".join(f"coalesce({_hu(f'CAST(round({r} * 100) AS BIGINT)', '100', 1)}, 0.0) AS {r}"
                  for r in ("delivery_rate", "open_rate", "click_rate", "failure_rate"))},
       CASE WHEN a.receipts IS NULL THEN []::INTEGER[] WHEN len(codes) = 0 THEN [0] ELSE codes END AS recommendations
FROM goal_requests q JOIN tags t USING (goal_id) JOIN resolved r USING (goal_id) JOIN metrics m ON m.intent = r.run_type
     JOIN caps USING (goal_id) LEFT JOIN sent USING (goal_id) LEFT JOIN ch USING (goal_id) LEFT JOIN advised a USING (goal_id)"""

ORDER_COHORT_MISMATCHES_SQL = f"""
WITH members AS (SELECT trim(customer_id, {_T}) AS customer_id, min(nullif(trim(story_customer_id, {_T}), '')) AS id
                 FROM showcase_cohort GROUP BY 1),
lines AS (SELECT DISTINCT order_id, trim(customer_id, {_T}) AS customer_id, is_story_customer,
                 nullif(trim(story_customer_id, {_T}), '') AS story_customer_id FROM order_lines)
SELECT l.*, CASE WHEN m.customer_id IS NULL THEN 0 ELSE 1 END AS expected_flag, m.id AS expected_id
FROM lines l LEFT JOIN members m USING (customer_id)
WHERE l.customer_id IN (SELECT trim(customer_id, {_T}) FROM shoppers)
  AND (is_story_customer IS DISTINCT FROM CASE WHEN m.customer_id IS NULL THEN 0 ELSE 1 END
       OR story_customer_id IS DISTINCT FROM m.id)"""

MESSAGE_RETRIES_SQL = f"""
WITH gated AS (
  SELECT trim(communication_id, {_T}) AS communication_id, trim(campaign_id, {_T}) AS campaign_id,
         trim(customer_id, {_T}) AS customer_id, upper(trim(channel, {_T})) AS channel, campaign_type, message,
         retry_count, created_at
  FROM sent_messages
  WHERE trim(communication_id, {_T}) <> '' AND trim(customer_id, {_T}) <> ''
    AND upper(trim(channel, {_T})) IN ('EMAIL', 'SMS', 'PUSH', 'WHATSAPP')
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY communication_id ORDER BY retry_count DESC, created_at DESC, campaign_id,
                                        customer_id, channel, campaign_type, message) AS place FROM gated)
SELECT communication_id, campaign_id, customer_id, channel, campaign_type, message, 'RETRY' AS status,
       CAST(retry_count + 1 AS INTEGER) AS retry_count
FROM ranked JOIN ({LATEST_STATUS_SQL}) s USING (communication_id)
WHERE place = 1 AND s.status = 'FAILED' AND retry_count < 3"""

REFERENCE_SQL.update({"order_cohort_mismatches": ORDER_COHORT_MISMATCHES_SQL, "message_retries": MESSAGE_RETRIES_SQL})

CAMPAIGN_UPLIFT_SQL = f"""
WITH {_SHOPPER_LINES}, {_LEDGER},
received AS (SELECT communication_id, min(event_timestamp) AS delivered_at FROM ledger WHERE event = 'DELIVERED' GROUP BY 1),
sent AS (SELECT communication_id, campaign_id, customer_id FROM (
  SELECT *, row_number() OVER (PARTITION BY communication_id ORDER BY created_at, campaign_id, customer_id) AS rn
  FROM (SELECT trim(communication_id, {_T}) AS communication_id, trim(campaign_id, {_T}) AS campaign_id,
               trim(customer_id, {_T}) AS customer_id, created_at FROM sent_messages)) WHERE rn = 1),
delivered AS (SELECT * FROM sent JOIN received USING (communication_id)),
starts AS (SELECT campaign_id, min(delivered_at)::DATE AS start_date FROM delivered GROUP BY 1),
days AS (SELECT DISTINCT customer_id, order_day FROM bought),
periods AS (SELECT start_date, s.customer_id, coalesce(bool_or(order_day < start_date), false) AS before,
                   coalesce(bool_or(order_day >= start_date), false) AS after
            FROM (SELECT DISTINCT start_date FROM starts) JOIN (SELECT DISTINCT customer_id, join_date FROM shop) s
                 ON join_date <= start_date - 14
                 LEFT JOIN days d ON d.customer_id = s.customer_id AND order_day BETWEEN start_date - 14 AND start_date + 13
            GROUP BY 1, 2),
everyone AS (SELECT campaign_id, start_date, before, after,
                    (campaign_id, customer_id) IN (SELECT (campaign_id, customer_id) FROM delivered) AS treated
             FROM starts JOIN periods USING (start_date)),
counts AS (SELECT campaign_id, start_date, count(*) FILTER (treated) AS treated,
                  count(*) FILTER (treated AND before) AS treated_before, count(*) FILTER (treated AND after) AS treated_after,
                  count(*) FILTER (NOT treated) AS control, count(*) FILTER (NOT treated AND before) AS control_before,
                  count(*) FILTER (NOT treated AND after) AS control_after
           FROM everyone GROUP BY 1, 2)
SELECT *, {_hu('100 * ((treated_after - treated_before) * control - (control_after - control_before) * treated)',
               'treated * control', 2)} AS uplift,
       (SELECT max(order_day) FROM bought) >= start_date + 13 AS complete
FROM counts WHERE treated > 0"""

SEGMENT_ENGAGEMENT_TRENDS_SQL = f"""
WITH {_LEDGER},
sent AS (SELECT communication_id, customer_id, date_trunc('week', created_at AT TIME ZONE 'UTC')::DATE AS week_start FROM (
  SELECT *, row_number() OVER (PARTITION BY communication_id ORDER BY created_at, campaign_id, customer_id) AS rn
  FROM (SELECT trim(communication_id, {_T}) AS communication_id, trim(campaign_id, {_T}) AS campaign_id,
               trim(customer_id, {_T}) AS customer_id, created_at FROM sent_messages)
  WHERE communication_id <> '') WHERE rn = 1),
placed AS (SELECT s.communication_id, week_start, coalesce(segment, 'UNKNOWN') AS segment
           FROM sent s LEFT JOIN ({CUSTOMER_SEGMENT_SQL}) USING (customer_id)),
weekly AS (SELECT week_start, segment, count(DISTINCT p.communication_id) AS messages, count(event) AS receipts, {_COUNTS}
           FROM placed p LEFT JOIN ledger USING (communication_id) GROUP BY 1, 2),
rated AS (SELECT week_start, segment, messages, receipts, {_rates(2)} FROM weekly)
SELECT r.*, round(r.delivery_rate - e.delivery_rate, 2) AS delivery_change, round(r.open_rate - e.open_rate, 2) AS open_change,
       round(r.click_rate - e.click_rate, 2) AS click_change
FROM rated r LEFT JOIN rated e ON e.segment = r.segment AND e.week_start = r.week_start - 7"""

REFERENCE_SQL.update({"campaign_uplift": CAMPAIGN_UPLIFT_SQL, "segment_engagement_trends": SEGMENT_ENGAGEMENT_TRENDS_SQL})
