"""Track completed stages so that a multi-stage job can resume after an interruption."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from celldrift.sources import storage

logger = logging.getLogger(__name__)


class StageLog:
    """Keeps one marker file per stage, holding the input fingerprint of its last completed run."""

    def __init__(self, spark: SparkSession, marker_dir: str) -> None:
        self.spark = spark
        self.folder = marker_dir
        self._previous_note = ""

    def run_once(
        self, stage: str, stage_fn: Callable[[], object], *inputs: object
    ) -> None:
        """Run a stage unless it completed with the same ``inputs`` since the previous stage ran.

        The marker is written last, so an interrupted stage is rerun in full before any downstream
        stage reads its output. ``stage_fn`` must be idempotent.
        """
        marker_path = f"{self.folder}/{stage}"
        fingerprint = hashlib.sha256(
            repr((self._previous_note, inputs)).encode()
        ).hexdigest()
        marker = storage.read_marker(self.spark, marker_path) or ""
        if marker.startswith(fingerprint):
            logger.info("Skipping the finished stage %s", marker_path)
        else:
            logger.info("Running the stage %s", marker_path)
            if marker:
                storage.write_note(self.spark, marker_path, "")
            stage_fn()
            marker = f"{fingerprint} {uuid.uuid4()}"
            storage.write_note(self.spark, marker_path, marker)
        self._previous_note = marker
