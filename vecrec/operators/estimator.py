"""The dual encoder as a Spark ML estimator and model.

``TwoTowerEstimator.fit(pairs)`` runs the distributed training loop of
``vecrec.operators.training`` and returns a ``TwoTowerModel``, a transformer
that encodes a feature table with one of its towers.  The model also exposes
both towers, the per-epoch history and its parameter count, so one fitted
object serves batch retrieval, cold-start retrieval and reporting.

Feature tables for validation retrieval (``users``, ``items``) and the
validation truth are data, so they are constructor arguments rather than
params; hyperparameters are ML params with the training defaults.
"""

from __future__ import annotations

import dataclasses

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame

from vecrec.operators import encoder
from vecrec.operators import training as ops

_DEFAULTS = ops.FitConfig()


class _TwoTowerParams(Params):
    epochs = Param(Params._dummy(), "epochs", "maximum training epochs", TypeConverters.toInt)
    patience = Param(Params._dummy(), "patience", "epochs without a validation gain before stopping", TypeConverters.toInt)
    batchSize = Param(Params._dummy(), "batchSize", "pairs per mini-batch", TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "peak AdamW learning rate", TypeConverters.toFloat)
    minLearningRate = Param(Params._dummy(), "minLearningRate", "floor of the cosine decay", TypeConverters.toFloat)
    weightDecay = Param(Params._dummy(), "weightDecay", "AdamW weight decay", TypeConverters.toFloat)
    dropout = Param(Params._dummy(), "dropout", "dropout rate in training", TypeConverters.toFloat)
    temperature = Param(Params._dummy(), "temperature", "initial softmax temperature", TypeConverters.toFloat)
    hidden = Param(Params._dummy(), "hidden", "hidden layer widths of each tower", TypeConverters.toListInt)
    embeddingWidth = Param(Params._dummy(), "embeddingWidth", "output width of each tower", TypeConverters.toInt)
    shards = Param(Params._dummy(), "shards", "number of data-parallel shards", TypeConverters.toInt)
    rounds = Param(Params._dummy(), "rounds", "times per epoch that the shards average their weights", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of initialisation, shuffling and dropout", TypeConverters.toInt)
    runDir = Param(Params._dummy(), "runDir", "folder for checkpoint, progress and history", TypeConverters.toString)
    runId = Param(Params._dummy(), "runId", "name of the run in its history", TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            epochs=_DEFAULTS.epochs,
            patience=_DEFAULTS.patience,
            batchSize=_DEFAULTS.batch_size,
            learningRate=_DEFAULTS.lr,
            minLearningRate=_DEFAULTS.lr_min,
            weightDecay=_DEFAULTS.weight_decay,
            dropout=_DEFAULTS.dropout,
            temperature=_DEFAULTS.temperature,
            hidden=list(_DEFAULTS.hidden),
            embeddingWidth=_DEFAULTS.embedding_width,
            shards=_DEFAULTS.shards,
            rounds=_DEFAULTS.rounds,
            seed=_DEFAULTS.seed,
            runId="run",
        )

    def fit_config(self) -> ops.FitConfig:
        g = self.getOrDefault
        return dataclasses.replace(
            _DEFAULTS,
            epochs=g(self.epochs),
            patience=g(self.patience),
            batch_size=g(self.batchSize),
            lr=g(self.learningRate),
            lr_min=g(self.minLearningRate),
            weight_decay=g(self.weightDecay),
            dropout=g(self.dropout),
            temperature=g(self.temperature),
            hidden=tuple(g(self.hidden)),
            embedding_width=g(self.embeddingWidth),
            shards=g(self.shards),
            rounds=g(self.rounds),
            seed=g(self.seed),
        )


class TwoTowerEstimator(Estimator, _TwoTowerParams):
    """Fits both towers on ``(pinner_id, pin_id, weight, user_features, item_features)`` pairs.

    ``users`` and ``items`` are ``(pinner_id | pin_id, features)`` tables used
    to validate by exact retrieval after every epoch against ``val_truth``
    ``(pinner_id, pin_id)``; without a truth table all epochs run.
    """

    def __init__(self, users: DataFrame, items: DataFrame, val_truth: DataFrame | None = None, **params) -> None:
        super().__init__()
        self._users, self._items, self._val = users, items, val_truth
        unknown = [k for k in params if not self.hasParam(k)]
        if unknown:
            raise TypeError(f"unknown params: {unknown}")
        self._set(**{k: v for k, v in params.items() if v is not None})

    def _fit(self, pairs: DataFrame) -> TwoTowerModel:
        if not self.isDefined(self.runDir):
            raise ValueError("runDir must name a folder on shared storage")
        run_dir = self.getOrDefault(self.runDir)
        history = ops.fit(
            pairs, self._users, self._items, self._val, run_dir, self.fit_config(), run_id=self.getOrDefault(self.runId)
        )
        params_df, _ = ops.load_fitted(pairs.sparkSession, run_dir)
        model = TwoTowerModel(params_df, history)
        return self._copyValues(model)


class TwoTowerModel(Model, _TwoTowerParams):
    """A fitted dual encoder; ``transform`` encodes with the tower named by ``tower``."""

    tower = Param(Params._dummy(), "tower", "tower that transform applies: user or item", TypeConverters.toString)
    keyCol = Param(Params._dummy(), "keyCol", "id column kept beside the embedding", TypeConverters.toString)
    featuresCol = Param(Params._dummy(), "featuresCol", "feature vector column", TypeConverters.toString)

    def __init__(self, params: DataFrame, history: DataFrame | None = None) -> None:
        super().__init__()
        self._setDefault(tower="user", keyCol="pinner_id", featuresCol="features")
        self._params_df = params
        self._history = history
        self._tensors = encoder.tensors(params)

    def setTower(self, tower: str, key: str | None = None) -> TwoTowerModel:
        if tower not in ("user", "item"):
            raise ValueError("tower is user or item")
        self._set(tower=tower, keyCol=key or ("pinner_id" if tower == "user" else "pin_id"))
        return self

    def layers(self, tower: str) -> list[dict]:
        return encoder.layers_of(self._tensors[tower])

    def _transform(self, df: DataFrame) -> DataFrame:
        g = self.getOrDefault
        return encoder.encode(df, g(self.keyCol), self.layers(g(self.tower)), g(self.featuresCol))

    def encode_users(self, users: DataFrame, key: str = "pinner_id", features: str = "features") -> DataFrame:
        return encoder.encode(users, key, self.layers("user"), features)

    def encode_items(self, items: DataFrame, key: str = "pin_id", features: str = "features") -> DataFrame:
        return encoder.encode(items, key, self.layers("item"), features)

    @property
    def parameters(self) -> DataFrame:
        """The checkpoint table: one row per tensor."""
        return self._params_df

    @property
    def history(self) -> DataFrame | None:
        return self._history

    def parameter_count(self) -> DataFrame:
        return encoder.parameter_count(self._params_df)

    def temperature_value(self) -> float:
        return encoder.temperature(self._tensors)
