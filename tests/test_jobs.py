"""Integration tests for jobs: the three-stage pipeline, reruns, options and the CLI."""

import re
from unittest.mock import create_autospec, patch

import pytest

from tests.support import decision_model, enrichment_model, intake_model
from tests.support.arrivals import StreamSimulator, dying_after
from tests.support.rows import (
    to_arrow_table,
    assert_rows_equal,
    index_by,
    create_df,
    pick,
)
from tidegate import cli
from tidegate.decisions.routing import RESULTS
from tidegate.features.current import join_lookups
from tidegate.features.lookups import AGGREGATED_LOOKUPS, wallet_checks
from tidegate.jobs.decisions import run_decisions
from tidegate.jobs.end_to_end import run_end_to_end
from tidegate.jobs.features import run_feature_rebuild
from tidegate.jobs.stores import feature_table
from tidegate.plans import DEFAULT_AS_OF, dimensions
from tidegate.schemas import ADDRESS_CHECKS, RISK_RULES, WITHDRAWALS
from tidegate.sources.tables import InputError


def test_end_to_end_rerun_completes_after_crash(spark, data, tmp_path):
    events = data.rows("trigger_events")
    replies = data.rows("service_replies")
    staged = StreamSimulator(data, tmp_path / "staged")
    checks = enrichment_model.refreshed(events, data.rows("address_checks"), replies)
    staged.put("address_checks", to_arrow_table(ADDRESS_CHECKS, checks))
    features = staged.stated("feature_stream")
    reference_model = decision_model.DecisionModel(
        features, data.rows("risk_rules"), replies
    )
    expected = list(map(reference_model.decide, intake_model.expected_requests(events)))

    with dying_after(4, tmp_path / "out"):
        run_end_to_end(spark, data.path, tmp_path / "out", DEFAULT_AS_OF)
    outputs = run_end_to_end(spark, data.path, tmp_path / "out", DEFAULT_AS_OF)
    columns = [*RESULTS.names, "feature_match", "sanctions_status"]
    assert_rows_equal(
        outputs.journal.read().select(columns),
        [pick(row, *columns) for row in expected],
    )
    assert outputs.audit_log.read().count() == sum(
        len(row["stages"]) for row in expected
    )


def test_journaled_decision_is_kept_when_rules_change_before_publishing(
    spark, tiny, tmp_path
):
    inputs = StreamSimulator(tiny, tmp_path / "in")

    def run_with_rule_action(action):
        rule = (1, "all", "True", action, "", 1, "ACTIVE")
        inputs.put("risk_rules", to_arrow_table(RISK_RULES, [rule]))
        return run_decisions(spark, inputs.path, tmp_path / "out")

    with dying_after(1, tmp_path / "out" / "journal"):
        run_with_rule_action("REJECT")
    outputs = run_with_rule_action("PASS")
    for table in (outputs.results, outputs.audit_log):
        assert {row.decision for row in table.read().collect()} == {"REJECT", "HOLD"}


def test_duplicate_account_key_fails_feature_job(spark, tiny, tmp_path):
    inputs = StreamSimulator(tiny, tmp_path / "in")
    inputs.put("accounts", tiny.table("accounts").slice(0, 1), "again")
    with pytest.raises(InputError, match="accounts repeats 1 key"):
        run_feature_rebuild(spark, inputs.path, tmp_path / "out", DEFAULT_AS_OF)
    assert not feature_table(spark, tmp_path / "out").exists()


def test_missing_status_column_raises_instead_of_disabling_lists_or_rules(
    spark, tiny, tmp_path
):
    inputs = StreamSimulator(tiny, tmp_path / "in")
    for name in ("control_lists", "risk_rules"):
        inputs.put(name, tiny.table(name).drop_columns("status"))
    with pytest.raises(InputError, match="control_lists.status is missing"):
        run_feature_rebuild(spark, inputs.path, tmp_path / "features", DEFAULT_AS_OF)
    with pytest.raises(InputError, match="risk_rules.status is missing"):
        run_decisions(spark, inputs.path, tmp_path / "decisions")


@pytest.mark.parametrize("normalize", [False, True])
def test_lowercase_chain_joins_to_address_check_only_when_normalized(spark, normalize):
    checks = create_df(
        spark, ADDRESS_CHECKS, [("a", "ETH", "SANCTIONS", "CHECKED", True)]
    )
    withdrawals = create_df(spark, WITHDRAWALS, [dict(address="a", chain="eth")])
    row = join_lookups(
        withdrawals, {"wallet_checks": wallet_checks(checks)}, normalize
    ).first()
    assert (bool(row.is_sanctioned), row.chain) == (normalize, "eth")


def test_lookup_refresh_reports_every_table(spark, tiny):
    report = index_by("table_name", dimensions.lookup_refresh(spark, tiny.path))
    assert report.keys() == set(AGGREGATED_LOOKUPS)
    assert report["fan_in_24h"]["n_keys"] == len(tiny.stated("fan_in_24h"))
    assert {row["n_repeated_keys"] for row in report.values()} == {0}


def test_cli_streams_features_against_stored_lookups(spark, tiny, tmp_path):
    common_args = f"--input {tiny.path} --as-of 2024-01-31T08:00+08:00"
    cli.main(f"refresh-lookups {common_args} --output {tmp_path}/lookups".split())
    path_args = f"--output {tmp_path}/out --checkpoint {tmp_path}/cp --lookups {tmp_path}/lookups"
    cli.main(f"stream-features {common_args} {path_args} --files-per-batch 1".split())
    assert_rows_equal(
        feature_table(spark, tmp_path / "out").read(), tiny.stated("feature_stream")
    )


def test_cli_runs_query(spark, tiny, tmp_path):
    arguments = f"--input {tiny.path} --output {tmp_path}/out --as-of 2024-01-31T00:00Z"
    cli.main(f"query --name market_prices {arguments}".split())
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"), tiny.stated("market_prices")
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_cli_required_flags_satisfy_job_signature(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command])
    flags = re.findall(r"--[\w-]+", capsys.readouterr().err.partition("required:")[2])
    values = {"--name": "user_profile", "--prompt-file": __file__}
    job = create_autospec(cli.COMMANDS[command])
    job.__doc__ = cli.COMMANDS[command].__doc__
    with patch.dict(cli.COMMANDS, {command: job}), patch.object(cli, "build_session"):
        cli.main(
            [command, *(f"{flag}={values.get(flag, 'somewhere')}" for flag in flags)]
        )
    job.assert_called_once()
