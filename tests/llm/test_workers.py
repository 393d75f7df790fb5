"""Corpus jobs on workers that cannot import this package by themselves."""

import os
import subprocess
import sys
import textwrap

import shipflow


def test_jobs_need_no_installed_package(data_root, run_dir):
    # The package is on the path of the starting process only, and workers start in an empty folder.
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {os.path.dirname(os.path.dirname(shipflow.__file__))!r})
        from shipflow.llm import jobs
        from shipflow.session import build_session, ensure_checkpoint_dir
        spark = build_session("local[4]", shuffle_partitions=4)
        ensure_checkpoint_dir(spark, {run_dir!r})
        for job in (jobs.tokenize_documents, jobs.quality_scores, jobs.toxicity_scores, jobs.near_documents, jobs.aligned_tokens):
            assert job(spark, {os.path.join(data_root, "sf0.001")!r}).count() == 200, job
            job(spark, {os.path.join(data_root, "sf0.001")!r}).write.format("noop").mode("overwrite").save()
        print("all jobs ran")
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=run_dir, env=env, capture_output=True, text=True, timeout=600, check=False)
    assert "all jobs ran" in done.stdout, done.stderr[-3000:]
