"""Numbered folders of a table, each published whole.

A writer fills a staging folder and gives it the next free number by a rename that fails if the number is taken.  On a
file system with atomic renames (HDFS, local disks) readers see all of a folder or nothing, and of two writers that
want the same number one has to look again.  Spark passes over the staging folder, so what a stopped writer leaves
there is never read.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def staging_path(path: str) -> str:
    """An unused folder inside ``path`` that readers pass over."""
    return f"{path}/_staging/{uuid.uuid4().hex}"


def numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers of the folders ``name=<number>`` in ``path``, in order; none if there is no such path."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    found = (status.getPath().getName() for status in files.listStatus(folder))
    return sorted(int(n.removeprefix(f"{name}=")) for n in found if n.startswith(f"{name}="))


def publish(spark: SparkSession, staged: str, path: str, name: str, number: int) -> bool:
    """Make a staged folder ``name=<number>`` of ``path``; False if another writer took the number."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(spark._jsc.hadoopConfiguration())
    no_options = spark._sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        context.rename(hadoop.Path(staged), hadoop.Path(f"{path}/{name}={number}"), no_options)
    except Py4JJavaError as error:
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    return True
