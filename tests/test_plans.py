"""Physical plans: dimension broadcasts, pruned scans, and no Python outside the codecs."""

from __future__ import annotations

from coastharm.jobs import long, reports
from oracle import plan_text


def test_long_plan_broadcasts_dimensions_and_prunes_scans(spark, sf0001):
    plan = plan_text(long.harmonize_long_table(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastHashJoin" in plan
    pushed = [line for line in plan.splitlines() if "PushedFilters: [" in line and "In(art, [Abborre,Tanglake])" in line]
    years = ("GreaterThanOrEqual(provtagningsdatum,2014-)", "LessThan(provtagningsdatum,2024-)")
    assert pushed and all(x in line for line in pushed for x in ("IsNotNull(provplatsmiljo)", "IsNotNull(media)", *years))
    # The covariate branch reads only the columns it needs.
    assert "ReadSchema: struct<provtagningsdatum:string,provplatsmiljo:string,media:string,provtagningssyfte:string,art:string,rapportkodlabb:string,ntlkemiparameterid:string,matvardetal:double>" in plan


def test_statistics_stay_in_the_jvm(spark, sf0001):
    for job in (reports.theil_sen_trend_job, reports.flag_outliers_job, reports.fit_tissue_regression_job):
        plan = plan_text(job(spark, sf0001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan
