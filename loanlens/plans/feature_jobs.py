"""Feature jobs over a folder of source tables.

Each job takes a session and the folder holding the Parquet source tables,
and returns a lazy DataFrame.
"""

from __future__ import annotations

import hashlib
import inspect
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import columns
from loanlens.operators import arrears
from loanlens.operators import features as feat
from loanlens.session import workspace
from loanlens.sources import landing
from loanlens.sources.tables import load_tables, read_table, table_path, trim_headers

# The tables that the feature table adds to the applicants, in the order of its builder.
HISTORY_TABLES = ("previous_application", "bureau", "pos_cash", "installments")

# The client with the longest history, and a key that no applicant has, so that the report of unknown keys shows.
PROFILE_EXAMPLE_CLIENTS = [100001, 0]


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen bureau-credit features per client."""
    return feat.bureau_features(read_table(spark, data_dir, "bureau"))


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve earlier-application features per client."""
    return feat.previous_application_features(read_table(spark, data_dir, "previous_application"))


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight days-past-due features per client from POS and cash balances."""
    return feat.pos_cash_features(read_table(spark, data_dir, "pos_cash"),
                                  read_table(spark, data_dir, "previous_application"))


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven instalment-payment features per client."""
    return feat.installment_features(read_table(spark, data_dir, "installments"),
                                     read_table(spark, data_dir, "previous_application"))


def previous_loan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier-loan count and approved / refused shares for every applicant."""
    return feat.previous_loan_summary(read_table(spark, data_dir, "application"),
                                      read_table(spark, data_dir, "previous_application"))


def loan_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalments and arrears of every earlier loan."""
    return arrears.loan_arrears(read_table(spark, data_dir, "installments"), read_table(spark, data_dir, "previous_application"))


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core applicant attributes with the credit-to-income ratio."""
    return feat.application_features(read_table(spark, data_dir, "application"))


def feature_table(spark: SparkSession, data_dir: str,
                  applicants: str = "application") -> DataFrame:
    """The client feature table; ``applicants`` names the spine table."""
    return feat.build_feature_table(
        read_table(spark, data_dir, applicants),
        read_table(spark, data_dir, "previous_application"),
        read_table(spark, data_dir, "bureau"),
        read_table(spark, data_dir, "pos_cash"),
        read_table(spark, data_dir, "installments"))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per applicant: application columns plus 41 history features."""
    return feature_table(spark, data_dir)


def profile_keys(spark: SparkSession, application: DataFrame, sample_size: int = 10,
                 seed: int = 42) -> DataFrame:
    """The clients to profile: two fixed keys plus a seeded sample
    of applicants, so the lookup covers known and unknown keys alike."""
    from loanlens.operators.sampling import sample_keys
    examples = spark.createDataFrame([(k,) for k in PROFILE_EXAMPLE_CLIENTS], f"{feat.CLIENT} long")
    return examples.unionByName(sample_keys(application.select(feat.CLIENT).distinct(),
                                            sample_size, seed))


def client_profile_lookup(spark: SparkSession, data_dir: str,
                          keys: list[int] | None = None) -> DataFrame:
    """Side-by-side profile of the chosen clients; unknown keys are logged."""
    application = read_table(spark, data_dir, "application")
    if keys is None:
        keys = [r[0] for r in profile_keys(spark, application).collect()]
    keys = sorted({int(k) for k in keys if k is not None})
    found = application.where(F.col(feat.CLIENT).isin(keys)).select(feat.CLIENT).distinct().collect()
    unknown = set(keys) - {r[0] for r in found}
    if unknown:
        print(f"client_profile_lookup: keys not found in application: {sorted(unknown)}")
    return feat.client_profile(application,
                               read_table(spark, data_dir, "previous_application"),
                               read_table(spark, data_dir, "pos_cash"),
                               read_table(spark, data_dir, "installments"),
                               keys)


def bureau_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven lateness features per client from the monthly status of credits with other lenders."""
    return feat.bureau_balance_features(read_table(spark, data_dir, "bureau"),
                                        read_table(spark, data_dir, "bureau_balance"))


def feature_store(spark: SparkSession, data_dir: str, applicants: str = "application") -> str:
    """The folder for feature tables built from the source tables as they are now, by the present code:
    a table written anew, or other feature code, leads to another folder."""
    state = [f"{name} {landing.table_state(spark, table_path(data_dir, name))}" for name in (applicants, *HISTORY_TABLES)]
    text = "|".join([posixpath.normpath(data_dir), inspect.getsource(feat), inspect.getsource(columns), *state])
    return workspace(spark, "features", hashlib.sha1(text.encode()).hexdigest()[:16])


def _stored(spark: SparkSession, base: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The newest complete table below ``base``, built and written first if there is none."""
    for run in reversed(landing.list_dirs(spark, base)):
        if landing.complete(spark, posixpath.join(base, run)):
            return spark.read.parquet(posixpath.join(base, run))
    path = landing.new_run(base)
    build().write.parquet(path)
    return spark.read.parquet(path)


def _history_store(spark: SparkSession, data_dir: str, name: str) -> str:
    return posixpath.join(feature_store(spark, data_dir, HISTORY_TABLES[0]), name)


def stored_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every earlier loan with the sums of its history rows, stored once for each state of the source tables."""
    return _stored(spark, _history_store(spark, data_dir, "loans"), lambda: feat.summarize_loans(
        *[read_table(spark, data_dir, name) for name in ("previous_application", "pos_cash", "installments")]))


def stored_feature_table(spark: SparkSession, data_dir: str, applicants: str = "application") -> DataFrame:
    """The client feature table, built from the stored loans and stored once for each state of the source tables."""
    return _stored(spark, feature_store(spark, data_dir, applicants), lambda: feat.feature_table_of_loans(
        *[read_table(spark, data_dir, name) for name in (applicants, "previous_application", "bureau")], stored_loans(spark, data_dir)))


def stored_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history features of every client that has any, stored likewise, for applications that arrive later."""
    return _stored(spark, _history_store(spark, data_dir, "histories"), lambda: feat.client_histories(
        *[read_table(spark, data_dir, name) for name in ("previous_application", "bureau")], stored_loans(spark, data_dir)))


def build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from landed CSV copies of the source tables, store it for the model jobs, and report
    for each table the rows read, the rows that belong to an applicant, and how many applicants have any."""
    tables = load_tables(spark, data_dir, ("application", *HISTORY_TABLES))
    run = landing.new_run(workspace(spark, "landing"))
    landing.land_tables(tables, run)
    landed = {name: trim_headers(landing.read_landed(spark, posixpath.join(run, name), df.schema)) for name, df in tables.items()}
    feat.build_feature_table(*landed.values()).write.parquet(landing.new_run(feature_store(spark, data_dir)))
    return feat.rows_used(*landed.values())
