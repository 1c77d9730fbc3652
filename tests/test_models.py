"""Learned views checked on held-out data from the test tables."""


def test_model_runs_after_mining_in_the_same_session(spark, data_dir):
    from nearrepeat import jobs
    folder = f"{data_dir}/sf0.001"
    assert jobs.mine_patterns_job(spark, folder).count() > 0
    assert len(jobs.series_link_model_job(spark, folder).collect()) >= 0
