"""Identity-label jobs over the payment-message archive.

From the archived topic, the merchant dimension (wide-column cells) and the
stored order state, these jobs build the per-identity daily counts of
orders, devices and merchants and publish them as wide-column cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personae.operators import cells as cl
from personae.operators import messages as mg
from personae.operators import offsets as of
from personae.operators import orders as od
from personae.session import run_folder
from personae.sinks.tables import materialize, merge_in_place, read_in_place
from personae.sources.messages import decode_messages
from personae.sources.tables import read_table

# Days of the serving-table overwrite example: cells of the first day are
# overwritten by those of the second.
CURRENT_DAY = "2019-03-09"
UPDATE_DAY = "2019-03-10"

LABEL_CELLS = "rowkey string, family string, qualifier string, value string, day date"


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return decode_messages(read_table(spark, root, "auth_messages"))


def _allowlist(spark: SparkSession, root: str) -> DataFrame:
    return mg.merchant_allowlist(read_table(spark, root, "merchant_cells"))


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return mg.latest_orders(mg.allowed_merchant_messages(_decoded(spark, root),
                                                         _allowlist(spark, root)))


def _merged_state(spark: SparkSession, root: str) -> DataFrame:
    return od.upsert_rows(read_table(spark, root, "order_snapshot"),
                          od.order_updates(_latest(spark, root)))


def decode_auth_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every archived message with its five payload fields and a corrupt flag."""
    return _decoded(spark, root).drop("value")


def identified_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages with an identity and a score."""
    return mg.records(mg.identified(_decoded(spark, root)))


def confident_messages(spark: SparkSession, root: str) -> DataFrame:
    """Identified messages whose score is a number above 0.7."""
    return mg.records(mg.confident(_decoded(spark, root), mg.SCORE_THRESHOLD))


def confident_messages_lexical(spark: SparkSession, root: str) -> DataFrame:
    """Identified messages whose score text sorts after 0.7."""
    return mg.records(mg.confident(_decoded(spark, root), mg.SCORE_THRESHOLD, lexical=True))


def merchant_rows(spark: SparkSession, root: str) -> DataFrame:
    """The merchant dimension, one row per merchant with its latest values."""
    return mg.merchant_rows(read_table(spark, root, "merchant_cells")).select(
        "rowkey", *mg.MERCHANT_QUALIFIERS)


def merchant_allowlist(spark: SparkSession, root: str) -> DataFrame:
    """Merchants whose latest industry code is allowed."""
    return _allowlist(spark, root)


def allowed_merchant_messages(spark: SparkSession, root: str) -> DataFrame:
    """Confident messages paid at an allowed merchant."""
    return mg.allowed_merchant_messages(_decoded(spark, root), _allowlist(spark, root))


def accepted_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records that pass every check of the label job; with the rejected
    messages they account for every archived row."""
    return mg.accepted_messages(_decoded(spark, root), _allowlist(spark, root))


def latest_orders(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every accepted order of the archive."""
    return _latest(spark, root).drop("version")


def rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of the archive: every message is screened once and written
    with its verdict, accepted and rejected rows in separate partitions
    below the work root; the rejected ones are returned."""
    screened = mg.screen_messages(_decoded(spark, root), _allowlist(spark, root))
    verdict = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    path = f"{run_folder(spark, 'screened-messages')}/screened"
    screened = screened.withColumn("verdict", verdict)
    screened.write.partitionBy("verdict").parquet(path)
    # With the schema given, a verdict that no message got is no error.
    return spark.read.schema(screened.schema).parquet(path).where("verdict = 'rejected'").select(
        "topic", "partition", "offset", "value", "reason")


def stamp_event_day(spark: SparkSession, root: str) -> DataFrame:
    """Every archived message with the day of its timestamp."""
    return mg.stamp_day(read_table(spark, root, "auth_messages")).select(
        "topic", "partition", "offset", "day")


def order_state_merge(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The archive's latest orders merged into the order table at ``location``.

    The table starts as the stored snapshot; without a location it is a new
    one below the work root.
    """
    updates = od.order_updates(_latest(spark, root))
    return merge_in_place(read_table(spark, root, "order_snapshot"),
                          location or run_folder(spark, "order-state"),
                          lambda stored: od.upsert_rows(stored, updates))


def daily_identity_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Exact daily order, device and merchant counts per identity."""
    return od.daily_identity_metrics(_merged_state(spark, root))


def approx_daily_identity_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Estimated daily order, device and merchant counts per identity."""
    return od.approx_daily_identity_metrics(_merged_state(spark, root))


def identity_label_changes(spark: SparkSession, root: str) -> DataFrame:
    """What merging the archive changes in the label counts of the stored orders."""
    before = od.daily_identity_metrics(read_table(spark, root, "order_snapshot"))
    return od.label_changes(before, od.daily_identity_metrics(_merged_state(spark, root)))


def identity_metric_cells(spark: SparkSession, root: str) -> DataFrame:
    """The daily counts as three serving-store cells per identity and day."""
    return od.metrics_to_cells(od.daily_identity_metrics(_merged_state(spark, root)))


def upsert_label_cells(spark: SparkSession, root: str) -> DataFrame:
    """The serving cells of one day overwritten by those of the next.

    The label cells are written once, partitioned by day, and both days are
    read back from their partitions, so the counts are computed once.
    """
    path = f"{run_folder(spark, 'label-cells')}/cells"
    materialize(identity_metric_cells(spark, root), path, ["day"])
    stored = spark.read.parquet(path)

    def day(value: str) -> DataFrame:
        return stored.where(F.col("day") == F.lit(value).cast("date")).drop("day")

    return cl.upsert_cells(day(CURRENT_DAY), day(UPDATE_DAY))


def last_known_identity_labels(spark: SparkSession, root: str) -> DataFrame:
    """Latest value of every label cell across all days."""
    return cl.latest_cells(identity_metric_cells(spark, root), "day")


def offset_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Next offset to read per topic partition of the archive."""
    return of.offset_ledger(read_table(spark, root, "auth_messages"))


def saved_offsets_merge(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The archive's next positions merged into the offsets table at ``location``.

    The table starts as the saved positions; without a location it is a new
    one below the work root.
    """
    ledger = of.offset_ledger(read_table(spark, root, "auth_messages"))
    return merge_in_place(read_table(spark, root, "saved_offsets"),
                          location or run_folder(spark, "saved-offsets"),
                          lambda saved: of.merge_saved_offsets(saved, ledger))


def unconsumed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Archived messages at or after their partition's saved position."""
    return of.unconsumed_messages(read_table(spark, root, "auth_messages"),
                                  read_table(spark, root, "saved_offsets"))


def rate_capped_batches(spark: SparkSession, root: str) -> DataFrame:
    """The unread messages split into bounded batches, one backfill job each."""
    return of.rate_capped_batches(read_table(spark, root, "auth_messages"),
                                  read_table(spark, root, "saved_offsets"))


def backfill_labels(messages: DataFrame, merchant_cells: DataFrame, order_state: DataFrame,
                    out_root: str) -> DataFrame:
    """Reprocess a whole message archive into the per-day label cells.

    Writes, in this order: the merged order state (a new table below
    ``out_root``), the label cells partitioned by day (the whole table, so a
    day without orders any more has no cells), and the offset ledger last, so
    a ledger never claims data whose outputs are missing.  Returns the cells
    read back.
    """
    base = out_root.rstrip("/")
    decoded = decode_messages(messages)
    latest = mg.latest_orders(mg.allowed_merchant_messages(
        decoded, mg.merchant_allowlist(merchant_cells)))
    state = materialize(od.upsert_rows(order_state, od.order_updates(latest)), f"{base}/order_state")
    cells = od.metrics_to_cells(od.daily_identity_metrics(state))
    stored = materialize(cells, f"{base}/label_cells", ["day"])
    materialize(of.offset_ledger(messages), f"{base}/offset_ledger")
    return stored.select(
        "rowkey", "family", "qualifier", "value", "day")


def catch_up_labels(messages: DataFrame, merchant_cells: DataFrame, orders: DataFrame, offsets: DataFrame,
                    location: str) -> DataFrame:
    """Process the messages after the saved positions and update three lasting tables.

    Below ``location`` lie the tables ``orders`` and ``offsets``, which begin
    as given, and ``labels``, the label cells of every stored order, which is
    returned.  ``merge_in_place`` updates each as a whole, the positions last:
    a run that stops anywhere leaves its messages unread, and reading them
    again leads to the same tables.  A run that finds nothing unread changes none.
    """
    base = location.rstrip("/")
    tables = {name: f"{base}/{name}" for name in ("orders", "labels", "offsets")}
    unread = of.unconsumed_messages(messages, read_in_place(offsets, tables["offsets"]))
    no_labels = messages.sparkSession.createDataFrame([], LABEL_CELLS)
    if unread.isEmpty():
        stored = read_in_place(orders, tables["orders"])
        if not read_in_place(no_labels, tables["labels"]).isEmpty() or stored.isEmpty():
            return read_in_place(no_labels, tables["labels"])
    updates = od.order_updates(mg.latest_orders(mg.allowed_merchant_messages(
        decode_messages(unread), mg.merchant_allowlist(merchant_cells))))
    stored = merge_in_place(orders, tables["orders"], lambda rows: od.upsert_rows(rows, updates))
    cells = od.metrics_to_cells(od.daily_identity_metrics(stored))
    labels = merge_in_place(no_labels, tables["labels"], lambda _: cells)
    merge_in_place(offsets, tables["offsets"],
                   lambda saved: of.merge_saved_offsets(saved, of.offset_ledger(unread)))
    return labels


def label_catch_up(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The label table after processing the unread messages only.

    Without a location the lasting tables are new ones below the work root.
    """
    return catch_up_labels(read_table(spark, root, "auth_messages"), read_table(spark, root, "merchant_cells"),
                           read_table(spark, root, "order_snapshot"), read_table(spark, root, "saved_offsets"),
                           location or run_folder(spark, "label-catch-up"))


def identity_labels_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Whole-archive reprocessing into day-partitioned label cells."""
    return backfill_labels(read_table(spark, root, "auth_messages"),
                           read_table(spark, root, "merchant_cells"),
                           read_table(spark, root, "order_snapshot"),
                           run_folder(spark, "label-backfill"))


# Portable SQL of the same results.

def _field_sql(name: str) -> str:
    number = rf"""regexp_extract(value, '"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)\s*[,}}]', 1)"""
    text = f"json_extract_string(jv, '$.{name}')"
    return (f"CASE WHEN corrupt OR {text} = 'null' THEN NULL "
            f"WHEN {text} IS NOT NULL AND {number} <> '' "
            f"AND TRY_CAST({number} AS DOUBLE) = TRY_CAST({text} AS DOUBLE) THEN {number} "
            f"ELSE {text} END")


DECODED_SQL = f"""
SELECT topic, partition, "offset", "timestamp", value,
  {_field_sql("OID_AUTHORDER")} AS order_id, {_field_sql("NO_IDCARD")} AS identity,
  {_field_sql("BE_IDCARD")} AS score, {_field_sql("OID_TRADERNO")} AS merchant,
  {_field_sql("DEVICE_ID")} AS device, corrupt
FROM (SELECT *, CASE WHEN corrupt THEN '{{}}' ELSE value END AS jv FROM (
  SELECT *, value IS NULL OR NOT coalesce(json_valid(value), false)
            OR json_type(CASE WHEN json_valid(value) THEN value ELSE '0' END) <> 'OBJECT'
            AS corrupt FROM auth_messages) c) m
"""

RECORD_SQL = 'topic, partition, "offset", "timestamp", order_id, identity, score, merchant, device'

IDENTIFIED_SQL = f"""
SELECT * FROM ({DECODED_SQL}) d WHERE NOT corrupt AND identity IS NOT NULL AND score IS NOT NULL
"""

SCORE_OK_SQL = (r"(regexp_full_match(score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')"
                " AND TRY_CAST(score AS DOUBLE) > 0.7 "
                "AND coalesce(TRY_CAST(score AS DECIMAL(38,18)) > 0.7, true))")

CONFIDENT_SQL = f"SELECT * FROM ({IDENTIFIED_SQL}) i WHERE {SCORE_OK_SQL}"

MERCHANT_ROWS_SQL = """
SELECT rowkey,
  arg_max(value, version_ts) FILTER (WHERE qualifier = 'oid_traderno') AS oid_traderno,
  arg_max(value, version_ts) FILTER (WHERE qualifier = 'industry_category_code')
    AS industry_category_code,
  arg_max(value, version_ts) FILTER (WHERE qualifier = 'merchant_name') AS merchant_name
FROM merchant_cells WHERE family = 'info' GROUP BY rowkey
"""

MERCHANT_ALLOWLIST_SQL = f"""
SELECT DISTINCT oid_traderno, industry_category_code FROM ({MERCHANT_ROWS_SQL}) r
WHERE oid_traderno IS NOT NULL AND industry_category_code IN
  ('A01001', 'A01003', 'A01005', 'A02003', 'A02005', 'A02007', 'A02008', 'A06001', 'A06004',
   'A06007')
"""

DECODE_AUTH_MESSAGES_SQL = f"""
SELECT topic, partition, "offset", "timestamp", order_id, identity, score, merchant, device,
       corrupt FROM ({DECODED_SQL}) d
"""

IDENTIFIED_MESSAGES_SQL = f"SELECT {RECORD_SQL} FROM ({IDENTIFIED_SQL}) i"

CONFIDENT_MESSAGES_SQL = f"SELECT {RECORD_SQL} FROM ({CONFIDENT_SQL}) c"

CONFIDENT_MESSAGES_LEXICAL_SQL = f"SELECT {RECORD_SQL} FROM ({IDENTIFIED_SQL}) i WHERE score > '0.7'"

ALLOWED_MERCHANT_MESSAGES_SQL = f"""
SELECT {RECORD_SQL} FROM ({CONFIDENT_SQL}) c
WHERE merchant IN (SELECT oid_traderno FROM ({MERCHANT_ALLOWLIST_SQL}) a)
"""

ACCEPTED_MESSAGES_SQL = f"""
SELECT * FROM ({ALLOWED_MERCHANT_MESSAGES_SQL}) a WHERE order_id IS NOT NULL AND order_id <> ''
"""

LATEST_ORDERS_SQL = f"""
SELECT order_id, r.identity, r.device, r.merchant, CAST(r."timestamp" AS DATE) AS day FROM (
  SELECT order_id, arg_max({{'identity': identity, 'device': device, 'merchant': merchant,
                            'timestamp': "timestamp"}},
                           {{'t': "timestamp", 'a': topic, 'p': partition, 'o': "offset"}}) AS r
  FROM ({ALLOWED_MERCHANT_MESSAGES_SQL}) m
  WHERE order_id IS NOT NULL AND order_id <> '' GROUP BY order_id) l
"""

ORDER_STATE_MERGE_SQL = f"""
WITH u AS ({LATEST_ORDERS_SQL})
SELECT * FROM order_snapshot WHERE OID_AUTHORDER NOT IN (SELECT order_id FROM u)
UNION ALL
SELECT order_id, identity, coalesce(device, 'null'), merchant, strftime(day, '%Y-%m-%d') FROM u
"""

DAILY_IDENTITY_METRICS_SQL = f"""
SELECT NO_IDCARD AS identity, TRY_CAST(DATADATE AS DATE) AS day,
  count(DISTINCT OID_AUTHORDER) AS SUM_ID_EYE_CPS_CNT_NOW,
  count(DISTINCT CASE WHEN DEVICE_ID <> 'null' THEN DEVICE_ID END) AS SUM_ID_EYE_CPS_DEV_CNT_NOW,
  count(DISTINCT OID_TRADERNO) AS SUM_ID_EYE_CPS_TRD_CNT_NOW
FROM ({ORDER_STATE_MERGE_SQL}) s GROUP BY 1, 2
"""

IDENTITY_LABEL_CHANGES_SQL = f"""
WITH b AS ({DAILY_IDENTITY_METRICS_SQL.replace(f"({ORDER_STATE_MERGE_SQL})", "order_snapshot")}),
a AS ({DAILY_IDENTITY_METRICS_SQL})
SELECT coalesce(b.identity, a.identity) AS identity, coalesce(b.day, a.day) AS day,
  b.SUM_ID_EYE_CPS_CNT_NOW AS SUM_ID_EYE_CPS_CNT_NOW_before,
  b.SUM_ID_EYE_CPS_DEV_CNT_NOW AS SUM_ID_EYE_CPS_DEV_CNT_NOW_before,
  b.SUM_ID_EYE_CPS_TRD_CNT_NOW AS SUM_ID_EYE_CPS_TRD_CNT_NOW_before,
  a.SUM_ID_EYE_CPS_CNT_NOW AS SUM_ID_EYE_CPS_CNT_NOW_after,
  a.SUM_ID_EYE_CPS_DEV_CNT_NOW AS SUM_ID_EYE_CPS_DEV_CNT_NOW_after,
  a.SUM_ID_EYE_CPS_TRD_CNT_NOW AS SUM_ID_EYE_CPS_TRD_CNT_NOW_after
FROM b FULL OUTER JOIN a ON b.identity = a.identity AND b.day = a.day
WHERE b.SUM_ID_EYE_CPS_CNT_NOW IS DISTINCT FROM a.SUM_ID_EYE_CPS_CNT_NOW
   OR b.SUM_ID_EYE_CPS_DEV_CNT_NOW IS DISTINCT FROM a.SUM_ID_EYE_CPS_DEV_CNT_NOW
   OR b.SUM_ID_EYE_CPS_TRD_CNT_NOW IS DISTINCT FROM a.SUM_ID_EYE_CPS_TRD_CNT_NOW
"""

IDENTITY_METRIC_CELLS_SQL = f"""
WITH m AS ({DAILY_IDENTITY_METRICS_SQL})
SELECT identity AS rowkey, 'cf' AS family, 'SUM_ID_EYE_CPS_CNT_NOW' AS qualifier,
       CAST(SUM_ID_EYE_CPS_CNT_NOW AS VARCHAR) AS value, day FROM m
UNION ALL SELECT identity, 'cf', 'SUM_ID_EYE_CPS_DEV_CNT_NOW',
       CAST(SUM_ID_EYE_CPS_DEV_CNT_NOW AS VARCHAR), day FROM m
UNION ALL SELECT identity, 'cf', 'SUM_ID_EYE_CPS_TRD_CNT_NOW',
       CAST(SUM_ID_EYE_CPS_TRD_CNT_NOW AS VARCHAR), day FROM m
"""

IDENTITY_LABELS_BACKFILL_SQL = IDENTITY_METRIC_CELLS_SQL

UPSERT_LABEL_CELLS_SQL = f"""
WITH c AS ({IDENTITY_METRIC_CELLS_SQL}),
cur AS (SELECT rowkey, family, qualifier, value FROM c WHERE day = DATE '2019-03-09'),
upd AS (SELECT rowkey, family, qualifier, value FROM c WHERE day = DATE '2019-03-10')
SELECT * FROM cur WHERE (rowkey, family, qualifier) NOT IN (SELECT (rowkey, family, qualifier) FROM upd)
UNION ALL SELECT * FROM upd
"""

LAST_KNOWN_IDENTITY_LABELS_SQL = f"""
SELECT rowkey, family, qualifier, arg_max(value, day) AS value, max(day) AS day
FROM ({IDENTITY_METRIC_CELLS_SQL}) c GROUP BY rowkey, family, qualifier
"""

REJECTED_MESSAGES_SQL = f"""
SELECT topic, partition, "offset", value, reason FROM (
  SELECT *, CASE WHEN corrupt THEN 'corrupt'
    WHEN identity IS NULL THEN 'no_identity'
    WHEN score IS NULL THEN 'no_score'
    WHEN NOT coalesce({SCORE_OK_SQL}, false) THEN 'low_score'
    WHEN merchant IS NULL OR merchant NOT IN (SELECT oid_traderno FROM ({MERCHANT_ALLOWLIST_SQL}) a)
      THEN 'merchant_not_allowed'
    WHEN order_id IS NULL OR order_id = '' THEN 'no_order_id' END AS reason
  FROM ({DECODED_SQL}) d) r
WHERE reason IS NOT NULL
"""

STAMP_EVENT_DAY_SQL = 'SELECT topic, partition, "offset", CAST("timestamp" AS DATE) AS day FROM auth_messages'

OFFSET_LEDGER_SQL = """
SELECT topic, partition, max("offset") + 1 AS untiloffset FROM auth_messages GROUP BY topic, partition
"""

SAVED_SQL = """
SELECT DISTINCT topic, TRY_CAST(partitionnum AS INTEGER) AS partition,
       TRY_CAST(untiloffset AS BIGINT) AS saved_offset FROM saved_offsets
"""

SAVED_OFFSETS_MERGE_SQL = f"""
WITH l AS ({OFFSET_LEDGER_SQL})
SELECT * FROM saved_offsets s
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.topic = s.topic
                  AND l.partition = TRY_CAST(s.partitionnum AS INTEGER))
UNION ALL SELECT topic, CAST(partition AS VARCHAR), CAST(untiloffset AS VARCHAR) FROM l
"""

UNCONSUMED_MESSAGES_SQL = f"""
SELECT m.* FROM auth_messages m LEFT JOIN ({SAVED_SQL}) s
  ON m.topic = s.topic AND m.partition = s.partition
WHERE s.saved_offset IS NULL OR m."offset" >= s.saved_offset
"""

RATE_CAPPED_BATCHES_SQL = f"""
WITH u AS (SELECT DISTINCT topic, partition, "offset" FROM ({UNCONSUMED_MESSAGES_SQL}) x),
lo AS (SELECT topic, partition, min("offset") AS lowest FROM auth_messages GROUP BY 1, 2),
st AS (SELECT lo.topic, lo.partition, coalesce(s.saved_offset, lo.lowest) AS start
       FROM lo LEFT JOIN ({SAVED_SQL}) s ON lo.topic = s.topic AND lo.partition = s.partition)
SELECT u.topic, u.partition, u."offset", CAST(floor((u."offset" - st.start) / 1000) AS BIGINT) AS batch
FROM u JOIN st ON u.topic = st.topic AND u.partition = st.partition
"""
