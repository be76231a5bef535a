"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import logging
import re
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

log = logging.getLogger("tripcadence")


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that the name is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", name)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a Hadoop glob pattern. Unlike `glob`, this doesn't fetch each path from the JVM."""
    fs, hadoop_path = _resolve(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def first_data_file(spark: SparkSession, path: str) -> str:
    """Search the path recursively and return the name of a file Spark would read, or an empty string if none."""
    fs, hadoop_path = _resolve(spark, path)
    root = qualify_path(spark, path)
    file_iterator = fs.listFiles(hadoop_path, True)
    while file_iterator.hasNext():
        file_path = file_iterator.next().getPath().toString()
        if not re.search(r"/[_.]", file_path.removeprefix(root)):
            return file_path.rpartition("/")[2]
    return ""


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    (fs, source_path), (_, target_path) = _resolve(spark, path), _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"{path} could not be renamed to {target}")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted when the application exits."""
    path = f"{parent}/tripcadence-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this application created with `make_temporary_folder`; ignore any other path."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document."""
    data = json.dumps(content, indent=1, ensure_ascii=False, default=str).encode()
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(data)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_report(spark: SparkSession, output: str, job: str, **report: Any) -> None:
    """Log what a job found, and keep it beside the job's results as `<job>_report.json`."""
    log.info("%s: %s", job, json.dumps(report, ensure_ascii=False, default=str))
    write_json(spark, f"{output}/{job}_report.json", report)
