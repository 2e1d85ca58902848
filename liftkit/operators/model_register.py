"""A folder of saved model pairs, each found by what it was learned from.

The key of a pair is a hash of its description: the state of the input files,
the rows and features learned from, and the classifier with its settings.  Jobs
that need the same pair share one fit, in this session and in later ones, and a
change of any of these leads to a new fit.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.ml import Estimator
from pyspark.ml.param import Params
from pyspark.sql import DataFrame, SparkSession

from liftkit.operators.learners import TwoModelUplift, TwoModelUpliftModel
from liftkit.session import lasting_root, matching_paths


def settings_of(value: object) -> object:
    """A classifier's class and parameters as plain values, stages of a pipeline included."""
    if isinstance(value, Params):
        return {"class": type(value).__name__} | {p.name: settings_of(v) for p, v in value.extractParamMap().items()}
    if isinstance(value, (list, tuple)):
        return [settings_of(v) for v in value]
    return value if isinstance(value, (bool, int, float, str, type(None))) else str(value)


class ModelRegister:
    """Model pairs under ``folder`` (default: a folder that outlives the session)."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or f"{lasting_root(spark)}/model-register").rstrip("/")

    def place(self, description: dict) -> str:
        text = json.dumps(description, sort_keys=True)
        return f"{self.folder}/{hashlib.sha256(text.encode()).hexdigest()}"

    def find(self, description: dict) -> str | None:
        """The folder of a complete pair, or None.  A pair's own record is written last."""
        complete = matching_paths(self.spark, f"{self.place(description)}/*/pair/_SUCCESS")
        return min(complete).removesuffix("/pair/_SUCCESS") if complete else None

    def pair(self, classifier: Estimator, learned_from: dict, rows: Callable[[], DataFrame]) -> TwoModelUpliftModel:
        """The saved pair of this classifier and description; fitted on ``rows()`` and saved if there is none.

        The pair is always loaded from its saved form, so that a first call and all later ones agree.
        Jobs that save the same pair at once do not disturb each other.
        """
        description = {"classifier": settings_of(classifier), **learned_from}
        found = self.find(description)
        if found is None:
            found = f"{self.place(description)}/{uuid.uuid4().hex}"
            TwoModelUplift(classifier).fit(rows()).save(found)
        return TwoModelUpliftModel.load(self.spark, found)
