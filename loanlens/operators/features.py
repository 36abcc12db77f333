"""Per-client credit-history features and the client feature table.

Every builder is one declarative plan: history rows are reduced per loan
first (map-side partial aggregation, one shuffle on the loan key), the
small per-loan partials are bridged to their owner through the distinct
loan keys of ``previous_application``, and summed again per client.  All
aggregates are decomposable (counts, sums, max), so a client or loan that
holds a large share of the rows never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import (
    clip_at_zero,
    days_to_months,
    equals_exactly,
    flag,
    present,
    safe_divide,
    zero_divide,
)

CLIENT = "SK_ID_CURR"
LOAN = "SK_ID_PREV"

# Recent-history cut-offs: last six months of balances, last 180 days of instalments.
POS_RECENT_MONTHS = -6
INST_RECENT_DAYS = -180
# At most so many loans of looked-up clients are broadcast (8 bytes each).
BROADCAST_LOANS = 1_000_000

BUREAU_FEATURES = [
    "BUREAU_COUNT", "BUREAU_ACTIVE_SUM", "BUREAU_CLOSED_SUM", "BUREAU_DPD_SUM",
    "BUREAU_DPD_RATE", "BUREAU_CREDIT_DAY_OVERDUE_MAX", "BUREAU_CREDIT_DAY_OVERDUE_MEAN",
    "BUREAU_AMT_CREDIT_SUM_MEAN", "BUREAU_AMT_CREDIT_SUM_MAX",
    "BUREAU_AMT_CREDIT_SUM_DEBT_MEAN", "BUREAU_AMT_CREDIT_SUM_DEBT_MAX",
    "BUREAU_DAYS_CREDIT_MEAN", "BUREAU_DAYS_CREDIT_MIN", "BUREAU_ACTIVE_RATIO",
]

PREVIOUS_FEATURES = [
    "PREV_COUNT", "PREV_APPROVED_SUM", "PREV_REFUSED_SUM", "PREV_APPROVAL_RATE",
    "PREV_AMT_APPLICATION_MEAN", "PREV_AMT_CREDIT_MEAN", "PREV_AMT_DIFF_MEAN",
    "PREV_DAYS_DECISION_MEAN", "PREV_DAYS_DECISION_MIN", "PREV_DOWN_PAYMENT_MEAN",
    "PREV_GOODS_PRICE_MEAN", "PREV_REFUSED_RATIO",
]

POS_FEATURES = [
    "pos_dpd_mean_all", "pos_late_ratio_all", "pos_dpd_mean_last_6m",
    "pos_late_ratio_last_6m", "pos_dpd_mean_older", "pos_late_ratio_older",
    "pos_dpd_trend", "months_since_last_late_pos",
]

INSTALLMENT_FEATURES = [
    "inst_late_ratio_all", "inst_dpd_mean_all", "inst_dpd_max_all",
    "inst_payment_ratio_all", "inst_late_ratio_last_6m", "inst_dpd_trend",
    "months_since_last_late_inst",
]

APPLICATION_FEATURES = [
    "income", "credit", "annuity", "credit_income_ratio", "days_birth", "days_employed",
]

LOAN_SUMMARY_FEATURES = ["n_prev_loans", "prev_approved_ratio", "prev_refused_ratio"]


def _count_where(cond: Column) -> Column:
    return F.sum(flag(cond)).cast("long")


def distinct_applicants(application: DataFrame) -> DataFrame:
    """One row per client key; re-sent copies of an application are identical."""
    return application.dropDuplicates([CLIENT])


def bureau_features(bureau: DataFrame) -> DataFrame:
    """Status, overdue, amount and age features per client from bureau credits.

    One row per non-null client key of ``bureau``. Status matches are exact
    (case and padding matter); NaN amounts count as missing.
    """
    overdue = F.col("CREDIT_DAY_OVERDUE")
    amount = present("AMT_CREDIT_SUM")
    debt = present("AMT_CREDIT_SUM_DEBT")
    agg = (bureau
           .where(F.col(CLIENT).isNotNull())
           .groupBy(CLIENT)
           .agg(F.count("SK_ID_BUREAU").alias("BUREAU_COUNT"),
                _count_where(equals_exactly("CREDIT_ACTIVE", "Active")).alias("BUREAU_ACTIVE_SUM"),
                _count_where(equals_exactly("CREDIT_ACTIVE", "Closed")).alias("BUREAU_CLOSED_SUM"),
                _count_where(overdue > 0).alias("BUREAU_DPD_SUM"),
                F.count(F.lit(1)).alias("_rows"),
                F.max(overdue).cast("long").alias("BUREAU_CREDIT_DAY_OVERDUE_MAX"),
                F.avg(overdue).alias("BUREAU_CREDIT_DAY_OVERDUE_MEAN"),
                F.avg(amount).alias("BUREAU_AMT_CREDIT_SUM_MEAN"),
                F.max(amount).alias("BUREAU_AMT_CREDIT_SUM_MAX"),
                F.avg(debt).alias("BUREAU_AMT_CREDIT_SUM_DEBT_MEAN"),
                F.max(debt).alias("BUREAU_AMT_CREDIT_SUM_DEBT_MAX"),
                F.avg("DAYS_CREDIT").alias("BUREAU_DAYS_CREDIT_MEAN"),
                F.min("DAYS_CREDIT").cast("long").alias("BUREAU_DAYS_CREDIT_MIN")))
    return agg.select(
        CLIENT, "BUREAU_COUNT", "BUREAU_ACTIVE_SUM", "BUREAU_CLOSED_SUM", "BUREAU_DPD_SUM",
        safe_divide(F.col("BUREAU_DPD_SUM"), F.col("_rows")).alias("BUREAU_DPD_RATE"),
        "BUREAU_CREDIT_DAY_OVERDUE_MAX", "BUREAU_CREDIT_DAY_OVERDUE_MEAN",
        "BUREAU_AMT_CREDIT_SUM_MEAN", "BUREAU_AMT_CREDIT_SUM_MAX",
        "BUREAU_AMT_CREDIT_SUM_DEBT_MEAN", "BUREAU_AMT_CREDIT_SUM_DEBT_MAX",
        "BUREAU_DAYS_CREDIT_MEAN", "BUREAU_DAYS_CREDIT_MIN",
        safe_divide(F.col("BUREAU_ACTIVE_SUM"), F.col("BUREAU_COUNT")).alias("BUREAU_ACTIVE_RATIO"),
    )


def previous_application_features(previous: DataFrame) -> DataFrame:
    """Approval, amount and timing features per client from earlier applications.

    Rows count as stored, so an exact copy of a loan row counts twice.
    """
    application_amt = present("AMT_APPLICATION")
    credit_amt = present("AMT_CREDIT")
    agg = (previous
           .where(F.col(CLIENT).isNotNull())
           .groupBy(CLIENT)
           .agg(F.count(LOAN).alias("PREV_COUNT"),
                _count_where(equals_exactly("NAME_CONTRACT_STATUS", "Approved")).alias("PREV_APPROVED_SUM"),
                _count_where(equals_exactly("NAME_CONTRACT_STATUS", "Refused")).alias("PREV_REFUSED_SUM"),
                F.count(F.lit(1)).alias("_rows"),
                F.avg(application_amt).alias("PREV_AMT_APPLICATION_MEAN"),
                F.avg(credit_amt).alias("PREV_AMT_CREDIT_MEAN"),
                F.avg(application_amt - credit_amt).alias("PREV_AMT_DIFF_MEAN"),
                F.avg("DAYS_DECISION").alias("PREV_DAYS_DECISION_MEAN"),
                F.min("DAYS_DECISION").cast("long").alias("PREV_DAYS_DECISION_MIN"),
                F.avg(present("AMT_DOWN_PAYMENT")).alias("PREV_DOWN_PAYMENT_MEAN"),
                F.avg(present("AMT_GOODS_PRICE")).alias("PREV_GOODS_PRICE_MEAN")))
    return agg.select(
        CLIENT, "PREV_COUNT", "PREV_APPROVED_SUM", "PREV_REFUSED_SUM",
        safe_divide(F.col("PREV_APPROVED_SUM"), F.col("_rows")).alias("PREV_APPROVAL_RATE"),
        "PREV_AMT_APPLICATION_MEAN", "PREV_AMT_CREDIT_MEAN", "PREV_AMT_DIFF_MEAN",
        "PREV_DAYS_DECISION_MEAN", "PREV_DAYS_DECISION_MIN", "PREV_DOWN_PAYMENT_MEAN",
        "PREV_GOODS_PRICE_MEAN",
        safe_divide(F.col("PREV_REFUSED_SUM"), F.col("PREV_COUNT")).alias("PREV_REFUSED_RATIO"),
    )


def bureau_balance_features(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Lateness features per client from the monthly status of credits with other lenders.

    One row per client of ``bureau``. Status 1 to 5 is late, 0 and C are not, anything else is
    unknown. Recent is ``MONTHS_BALANCE >= -6``. A ratio without known months is 0. Months are
    reduced per credit first, so a client with very many months never lands whole on one task.
    """
    status, month = F.col("STATUS"), F.col("MONTHS_BALANCE")
    late = status.isin("1", "2", "3", "4", "5")
    known = late | status.isin("0", "C")
    recent, older = month >= POS_RECENT_MONTHS, month < POS_RECENT_MONTHS
    counts = {"months": F.lit(True), "late_all": late, "known_all": known, "late_rec": late & recent,
              "known_rec": known & recent, "late_old": late & older, "known_old": known & older}
    credits = (bureau_balance.where(F.col("SK_ID_BUREAU").isNotNull()).groupBy("SK_ID_BUREAU")
               .agg(*[_count_where(c).alias(n) for n, c in counts.items()],
                    F.max(F.when(late | (status == "0"), status)).alias("worst"),
                    F.max(F.when(late, month)).alias("last_late")))
    client = (bureau.where(F.col(CLIENT).isNotNull()).select(CLIENT, "SK_ID_BUREAU").distinct()
              .join(credits, "SK_ID_BUREAU", "left").groupBy(CLIENT)
              .agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in counts],
                   F.max("worst").alias("worst"), F.max("last_late").alias("last_late")))

    def ratio(part: str) -> Column:
        return zero_divide(F.col(f"late_{part}"), F.col(f"known_{part}"))

    return client.select(
        CLIENT, F.col("months").alias("bb_months"), ratio("all").alias("bb_late_ratio_all"),
        ratio("rec").alias("bb_late_ratio_last_6m"), ratio("old").alias("bb_late_ratio_older"),
        (ratio("rec") - ratio("old")).alias("bb_late_trend"), F.col("worst").cast("int").alias("bb_worst_status"),
        F.abs("last_late").cast("long").alias("months_since_last_late_bb"))


def loan_owners(previous: DataFrame) -> DataFrame:
    """Distinct (loan, client) pairs: the bridge from history rows to clients.

    Ownership comes from ``previous_application`` only; the history tables'
    own client column is ignored.
    """
    # Hash-partitioned on the loan key once: the distinct and the joins on the
    # loan key then reuse that partitioning instead of shuffling again.
    return (previous
            .where(F.col(LOAN).isNotNull() & F.col(CLIENT).isNotNull())
            .select(LOAN, CLIENT)
            .repartition(LOAN)
            .distinct())


def bridge_to_clients(loan_partials: DataFrame, previous: DataFrame) -> DataFrame:
    """Attach per-loan partial aggregates to their owners.

    Every client with a loan keeps a row (partials NULL when the loan has no
    history); history of loans unknown to ``previous`` drops out.
    """
    return loan_owners(previous).join(loan_partials, LOAN, "left")


def _mean_or(total: Column, count: Column, rows: Column, empty: float) -> Column:
    """Mean of present values; ``empty`` when the slice has no rows, NULL when
    it has rows but no values."""
    return (F.when(rows == 0, F.lit(empty))
            .when(count > 0, total / count)
            .otherwise(F.lit(None).cast("double")))


def _share_or(part: Column, rows: Column, empty: float) -> Column:
    return F.when(rows == 0, F.lit(empty)).otherwise(part / rows)


def pos_cash_partials(pos_cash: DataFrame) -> DataFrame:
    """Per-loan sums of the point-of-sale balance rows."""
    dpd = F.col("SK_DPD")
    month = F.col("MONTHS_BALANCE")
    recent = month >= POS_RECENT_MONTHS
    older = month < POS_RECENT_MONTHS
    late = dpd > 0

    def slice_aggs(name: str, cond: Column | None) -> list[Column]:
        in_slice = cond if cond is not None else F.lit(True)
        value = F.when(in_slice, dpd)
        return [
            _count_where(in_slice).alias(f"rows_{name}"),
            F.sum(value).alias(f"dpd_sum_{name}"),
            F.count(value).alias(f"dpd_n_{name}"),
            _count_where(in_slice & late).alias(f"late_{name}"),
        ]

    return (pos_cash
            .where(F.col(LOAN).isNotNull())
            .groupBy(LOAN)
            .agg(*slice_aggs("all", None), *slice_aggs("rec", recent), *slice_aggs("old", older),
                 F.max(F.when(late, month)).alias("last_late_month")))


def pos_cash_features(pos_cash: DataFrame, previous: DataFrame) -> DataFrame:
    """Days-past-due features per client from monthly POS and cash balances.

    One row per client of ``previous_application``. Recent is
    ``MONTHS_BALANCE >= -6``, older ``< -6``; a row without a month only
    counts in "all". An empty slice gives 0; a slice whose measures are all
    missing gives a NULL mean and a 0 late share.
    """
    return pos_cash_features_of_loans(bridge_to_clients(pos_cash_partials(pos_cash), previous))


def pos_cash_features_of_loans(loans: DataFrame) -> DataFrame:
    """The same features from each loan's owner and partial sums."""
    sums = ["rows", "dpd_sum", "dpd_n", "late"]
    parts = [f"{s}_{sl}" for sl in ("all", "rec", "old") for s in sums]
    client = (loans.groupBy(CLIENT)
              .agg(*[F.coalesce(F.sum(p), F.lit(0)).alias(p) for p in parts],
                   F.max("last_late_month").alias("last_late_month")))

    def mean(sl: str) -> Column:
        return _mean_or(F.col(f"dpd_sum_{sl}"), F.col(f"dpd_n_{sl}"), F.col(f"rows_{sl}"), 0.0)

    def late(sl: str) -> Column:
        return _share_or(F.col(f"late_{sl}"), F.col(f"rows_{sl}"), 0.0)

    return client.select(
        CLIENT,
        mean("all").alias("pos_dpd_mean_all"),
        late("all").alias("pos_late_ratio_all"),
        mean("rec").alias("pos_dpd_mean_last_6m"),
        late("rec").alias("pos_late_ratio_last_6m"),
        mean("old").alias("pos_dpd_mean_older"),
        late("old").alias("pos_late_ratio_older"),
        (mean("rec") - mean("old")).alias("pos_dpd_trend"),
        F.abs(F.col("last_late_month")).cast("long").alias("months_since_last_late_pos"),
    )


def installment_dpd(inst: DataFrame) -> Column:
    """Days past due of an instalment: payment day minus due day, floored at
    0; missing when either day is missing."""
    return clip_at_zero(present("DAYS_ENTRY_PAYMENT") - present("DAYS_INSTALMENT"))


def installment_partials(installments: DataFrame) -> DataFrame:
    """Per-loan sums of the instalment rows."""
    dpd = installment_dpd(installments)
    due_day = present("DAYS_INSTALMENT")
    recent = due_day >= INST_RECENT_DAYS
    late = dpd > 0
    return (installments
            .where(F.col(LOAN).isNotNull())
            .groupBy(LOAN)
            .agg(F.count(F.lit(1)).alias("rows_all"),
                 _count_where(late).alias("late_all"),
                 F.sum(dpd).alias("dpd_sum_all"),
                 F.count(dpd).alias("dpd_n_all"),
                 F.max(dpd).alias("dpd_max_all"),
                 F.sum(present("AMT_PAYMENT")).alias("paid"),
                 F.sum(present("AMT_INSTALMENT")).alias("due"),
                 _count_where(recent).alias("rows_rec"),
                 _count_where(recent & late).alias("late_rec"),
                 F.sum(F.when(recent, dpd)).alias("dpd_sum_rec"),
                 F.count(F.when(recent, dpd)).alias("dpd_n_rec"),
                 F.max(F.when(late, due_day)).alias("last_late_day")))


def installment_client_features(client: DataFrame) -> DataFrame:
    """Final instalment features from per-client sums of the partials."""
    rows = F.col("rows_all")
    mean_all = _mean_or(F.col("dpd_sum_all"), F.col("dpd_n_all"), rows, 0.0)
    mean_rec = _mean_or(F.col("dpd_sum_rec"), F.col("dpd_n_rec"), F.col("rows_rec"), 0.0)
    due = F.coalesce(F.col("due"), F.lit(0.0))
    paid = F.coalesce(F.col("paid"), F.lit(0.0))
    return client.select(
        CLIENT,
        _share_or(F.col("late_all"), rows, 0.0).alias("inst_late_ratio_all"),
        mean_all.alias("inst_dpd_mean_all"),
        F.when(rows == 0, F.lit(0.0)).otherwise(F.col("dpd_max_all")).alias("inst_dpd_max_all"),
        F.when(due > 0, paid / due).otherwise(F.lit(1.0)).alias("inst_payment_ratio_all"),
        _share_or(F.col("late_rec"), F.col("rows_rec"), 0.0).alias("inst_late_ratio_last_6m"),
        F.when(F.col("rows_rec") == 0, F.lit(0.0)).otherwise(mean_rec - mean_all).alias("inst_dpd_trend"),
        days_to_months(F.col("last_late_day")).alias("months_since_last_late_inst"),
    )


INSTALLMENT_SUMS = ["rows_all", "late_all", "dpd_sum_all", "dpd_n_all", "rows_rec",
                    "late_rec", "dpd_sum_rec", "dpd_n_rec"]


def installment_features(installments: DataFrame, previous: DataFrame) -> DataFrame:
    """Lateness, share paid, recent lateness, trend and recency per client.

    One row per client of ``previous_application``; a client whose loans have
    no instalment rows gets 0, 0, 0, 1, 0, 0 and NULL recency.
    """
    return installment_features_of_loans(bridge_to_clients(installment_partials(installments), previous))


def installment_features_of_loans(loans: DataFrame) -> DataFrame:
    """The same features from each loan's owner and partial sums."""
    client = (loans.groupBy(CLIENT)
              .agg(*[F.coalesce(F.sum(p), F.lit(0)).alias(p) for p in INSTALLMENT_SUMS],
                   F.max("dpd_max_all").alias("dpd_max_all"),
                   F.sum("paid").alias("paid"),
                   F.sum("due").alias("due"),
                   F.max("last_late_day").alias("last_late_day")))
    return installment_client_features(client)


def previous_loan_summary(application: DataFrame, previous: DataFrame) -> DataFrame:
    """Earlier-loan count and approved / refused shares for every applicant;
    zeros for an applicant without earlier loans."""
    per_client = (previous
                  .where(F.col(CLIENT).isNotNull())
                  .groupBy(CLIENT)
                  .agg(F.count(F.lit(1)).alias("n_prev_loans"),
                       _count_where(equals_exactly("NAME_CONTRACT_STATUS", "Approved")).alias("_approved"),
                       _count_where(equals_exactly("NAME_CONTRACT_STATUS", "Refused")).alias("_refused")))
    keys = application.select(CLIENT).where(F.col(CLIENT).isNotNull()).distinct()
    joined = keys.join(per_client, CLIENT, "left")
    n = F.coalesce(F.col("n_prev_loans"), F.lit(0)).cast("long")
    return joined.select(
        CLIENT,
        n.alias("n_prev_loans"),
        F.when(n > 0, F.col("_approved") / n).otherwise(F.lit(0.0)).alias("prev_approved_ratio"),
        F.when(n > 0, F.col("_refused") / n).otherwise(F.lit(0.0)).alias("prev_refused_ratio"),
    )


def application_features(application: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Core applicant attributes with the credit-to-income ratio.

    With ``keys`` (a frame with ``SK_ID_CURR``) only those clients are
    returned; a key absent from ``application`` gives no row.
    """
    app = distinct_applicants(application)
    if keys is not None:
        app = app.join(keys.select(CLIENT).distinct(), CLIENT, "left_semi")
    income = present("AMT_INCOME_TOTAL")
    return app.select(
        CLIENT,
        F.col("AMT_INCOME_TOTAL").alias("income"),
        F.col("AMT_CREDIT").alias("credit"),
        F.col("AMT_ANNUITY").alias("annuity"),
        safe_divide(present("AMT_CREDIT"), income).alias("credit_income_ratio"),
        F.col("DAYS_BIRTH").alias("days_birth"),
        F.col("DAYS_EMPLOYED").alias("days_employed"),
    )


def build_feature_table(application: DataFrame, previous: DataFrame, bureau: DataFrame,
                        pos_cash: DataFrame, installments: DataFrame) -> DataFrame:
    """The client feature table: one row per applicant with every application
    column, then the earlier-application, bureau, balance and instalment
    features, left-joined on the client key. Nothing is filled: a client
    without earlier loans keeps NULL balance and instalment features.

    All four joins share the client key, so the aggregates and the spine are
    shuffled once on it and the joins reuse that partitioning.
    """
    return _with_histories(application, previous, bureau, pos_cash_features(pos_cash, previous), installment_features(installments, previous))


def _with_histories(application: DataFrame, previous: DataFrame, bureau: DataFrame, pos: DataFrame, inst: DataFrame) -> DataFrame:
    return (distinct_applicants(application)
            .join(previous_application_features(previous), CLIENT, "left")
            .join(bureau_features(bureau), CLIENT, "left")
            .join(pos, CLIENT, "left")
            .join(inst, CLIENT, "left"))


def summarize_loans(previous: DataFrame, pos_cash: DataFrame, installments: DataFrame) -> DataFrame:
    """``(SK_ID_PREV, SK_ID_CURR, pos, inst)``: every earlier loan with its owner and the partial sums of its balance and
    instalment rows, null where it has none.

    Stored once, it stands in for the two history tables, which are by far the largest: features for any set of
    applicants then come from a row for each loan, without reading or shuffling the histories again.
    """
    out = loan_owners(previous)
    for name, partials in (("pos", pos_cash_partials(pos_cash)), ("inst", installment_partials(installments))):
        sums = F.struct(*[c for c in partials.columns if c != LOAN])
        out = out.join(partials.select(LOAN, sums.alias(name)), LOAN, "left")
    return out


def feature_table_of_loans(application: DataFrame, previous: DataFrame, bureau: DataFrame, loans: DataFrame) -> DataFrame:
    """The client feature table from summarized loans instead of the history tables."""
    return _with_histories(application, previous, bureau, pos_cash_features_of_loans(loans.select(CLIENT, "pos.*")),
                           installment_features_of_loans(loans.select(CLIENT, "inst.*")))


def client_histories(previous: DataFrame, bureau: DataFrame, loans: DataFrame) -> DataFrame:
    """The history features alone, for every client with an earlier application or credit, whether they apply now or
    not."""
    clients = previous.select(CLIENT).union(bureau.select(CLIENT)).where(F.col(CLIENT).isNotNull())
    return feature_table_of_loans(clients, previous, bureau, loans)


def rows_used(application: DataFrame, previous: DataFrame, bureau: DataFrame,
              pos_cash: DataFrame, installments: DataFrame) -> DataFrame:
    """``(table_name, rows_read, rows_used, clients)``: how many rows of each table belong to an
    applicant, and to how many. Balances and instalments belong to the owner of their loan."""
    clients = application.select(CLIENT).where(F.col(CLIENT).isNotNull()).distinct().withColumn("_client", F.col(CLIENT))
    loans = loan_owners(previous).join(clients, CLIENT).select(LOAN, "_client")

    def account(name: str, rows: DataFrame, key: str, owners: DataFrame) -> DataFrame:
        per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        return per_key.join(owners, key, "left").agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("rows_read"),
            F.coalesce(F.sum(F.when(F.col("_client").isNotNull(), F.col("_n"))), F.lit(0)).alias("rows_used"),
            F.countDistinct("_client").alias("clients")).select(F.lit(name).alias("table_name"), "rows_read", "rows_used", "clients")

    return (account("application", application, CLIENT, clients)
            .union(account("previous_application", previous, CLIENT, clients))
            .union(account("bureau", bureau, CLIENT, clients))
            .union(account("pos_cash", pos_cash, LOAN, loans))
            .union(account("installments", installments, LOAN, loans)))


def client_profile(application: DataFrame, previous: DataFrame, pos_cash: DataFrame,
                   installments: DataFrame, keys: list[int]) -> DataFrame:
    """Side-by-side profile of the listed clients found in ``application``.

    The key list goes into the scans of the two client tables. The chosen clients' loans
    then pick the history rows before anything is shuffled, unless they are too many to broadcast.
    """
    listed = F.col(CLIENT).isin(keys)
    app, prev = application.where(listed), previous.where(listed)
    loans = loan_owners(prev).select(LOAN)
    if loans.limit(BROADCAST_LOANS + 1).count() <= BROADCAST_LOANS:
        loans = F.broadcast(loans)
    pos = pos_cash.join(loans, LOAN, "left_semi")
    inst = installments.join(loans, LOAN, "left_semi")
    return (application_features(app)
            .join(previous_loan_summary(app, prev), CLIENT, "left")
            .join(pos_cash_features(pos, prev), CLIENT, "left")
            .join(installment_features(inst, prev), CLIENT, "left")
            .select(CLIENT, *APPLICATION_FEATURES, *LOAN_SUMMARY_FEATURES,
                    *POS_FEATURES, *INSTALLMENT_FEATURES))
