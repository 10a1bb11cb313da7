"""Publish exports to fixed paths for downstream consumers that don't use the store."""

import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

from starfold.session import run_concurrently
from starfold.sources import files
from starfold.sources.store import Export

_PUBLISHED_MARKER = "_PUBLISHED"


def publish(spark: SparkSession, target: str, exports: Mapping[str, Export]) -> None:
    """Publish each export to ``<target>/<name>``, replacing the previous contents.

    All exports are staged first, so an interrupted job never publishes a partial directory.
    Previous publications are archived under ``<target>/_earlier``. Raises ``FileExistsError``
    if an output directory exists but is not a previous publication.
    """
    for output_dir in (files.join(target, name) for name in exports):
        if files.exists(spark, output_dir) and not files.exists(
            spark, files.join(output_dir, _PUBLISHED_MARKER)
        ):
            raise FileExistsError(
                f"{output_dir} exists and is not an earlier publication"
            )
    publication_id = uuid.uuid4().hex

    def stage_export(name: str) -> str:
        export = exports[name]
        path = files.join(target, "_drafts", publication_id, name)
        export.rows.write.save(path, export.format, **export.options)
        files.create_text(spark, files.join(path, _PUBLISHED_MARKER), publication_id)
        return path

    for name, staging_dir in zip(
        exports, run_concurrently(spark, stage_export, exports)
    ):
        output_dir = files.join(target, name)
        if files.exists(spark, output_dir):
            files.move(
                spark, output_dir, files.join(target, "_earlier", publication_id, name)
            )
        files.move(spark, staging_dir, output_dir)
