"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def prepare_session(spark: SparkSession) -> SparkSession:
    """All clocks in the tables are UTC; calendar parts and text parsing must use UTC too."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write (staged tables, serving state, ledgers, streaming checkpoints) write below
    it, so that every executor can read what another wrote and lineage can be cut reliably.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/shiprisk/{job}/{uuid.uuid4().hex}"
