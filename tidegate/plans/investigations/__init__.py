"""Queries that search the full history for fraud patterns."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidegate.investigations import flows, funding, links, sequences
from tidegate.plans import DEFAULT_AS_OF
from tidegate.sources.tables import Tables


def account_takeover_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find first payments to an address within an hour of a login from a new device."""
    tables = Tables(spark, data_dir)
    return sequences.detect_account_takeovers(tables.withdrawals, tables.logins)


def scam_payee_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find first payments to an address that far exceed the user's largest previous withdrawal."""
    return sequences.scam_payee_outliers(Tables(spark, data_dir).withdrawals)


def deposit_withdrawal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each withdrawal to the deposits that funded it and compute the holding time."""
    tables = Tables(spark, data_dir)
    return funding.match_deposits(tables.withdrawals, tables.deposits)


def pass_through_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that withdraw most of their deposited funds within an hour."""
    return funding.find_pass_through_accounts(
        deposit_withdrawal_matching(spark, data_dir)
    )


def sanctions_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's hop distance from a sanctioned address in the transfer graph."""
    tables = Tables(spark, data_dir)
    transfers = flows.union_transfers(tables.withdrawals, tables.deposits)
    return flows.compute_sanctions_hop_distance(transfers, tables.address_checks)


def layering_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest time sanctioned funds could have reached each user and wallet."""
    tables = Tables(spark, data_dir)
    transfers = flows.union_transfers(tables.withdrawals, tables.deposits)
    return flows.trace_layering(transfers, tables.address_checks)


def round_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected by cycles in the transfer graph."""
    tables = Tables(spark, data_dir)
    return flows.find_circular_flow_groups(
        flows.union_transfers(tables.withdrawals, tables.deposits)
    )


def risk_propagation(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Propagate risk from sanctioned addresses and denylisted users through the transfer graph."""
    tables = Tables(spark, data_dir)
    transfers = flows.union_transfers(tables.withdrawals, tables.deposits)
    return flows.propagate_risk(
        transfers, tables.address_checks, tables.control_lists, as_of
    )


def linked_account_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that share devices, IPs or destination addresses."""
    tables = Tables(spark, data_dir)
    return links.find_linked_pairs(tables.logins, tables.withdrawals)


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that are likely controlled by the same actor."""
    tables = Tables(spark, data_dir)
    return links.find_account_rings(tables.logins, tables.withdrawals)


def approx_similar_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts with similar sets of devices, IPs and addresses."""
    tables = Tables(spark, data_dir)
    return links.find_similar_accounts(tables.logins, tables.withdrawals)
