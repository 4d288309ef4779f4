"""A forecast run over one panel: fitted models and scored tables, built lazily.

A :class:`ForecastRun` owns the split panel of one settings choice and derives from it
the Markov matrix, state averages, feature table, boosted models (fitted once, stored
under the workspace and reloaded by later runs) and the scored forecasts that the
reports compare.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statecast import storage
from statecast.operators import boosted, horizon as horizon_ops, markov, panel as panel_ops, value as value_ops
from statecast.operators.next_state import NextStateModel
from statecast.plans.workspace import Workspace, panel_key, settings_key
from statecast.settings import FULL_FEATURES, REDUCED_FEATURES, BoostSettings, PanelSettings

FEATURE_TABLE_COLUMNS = (
    "entity_id",
    "period_start",
    "is_train",
    "state_code",
    "next_state_code",
    "value",
    *FULL_FEATURES,
)


def fit_together(*fits: Callable) -> None:
    """Fit several models at once: a boosted fit is a long row of short jobs, which leave most of a cluster idle."""
    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        for done in [pool.submit(fit) for fit in fits]:
            done.result()


class ForecastRun:
    def __init__(
        self,
        ws: Workspace,
        settings: PanelSettings = PanelSettings(),
        boost: BoostSettings = BoostSettings(),
        panel: DataFrame | None = None,
        tag: str = "built",
        value_col: str = "value",
        matrix: markov.Matrix | None = None,
        next_state_model: NextStateModel | None = None,
    ):
        """``panel`` replaces the workspace's panel (e.g. a loaded export); it must carry
        ``is_train``. ``tag`` keeps models fitted on such a panel apart. ``value_col`` is the panel column that state
        averages are taken of. ``matrix`` and ``next_state_model`` are used in place of the Markov matrix and the boosted
        transition model, which are then not fitted."""
        self.ws = ws
        self.spark = ws.spark
        self.settings = settings
        self.boost = boost
        self._panel = panel
        self.tag = tag
        self.value_col = value_col
        self.next_state_model = next_state_model
        self._memo: dict = {} if matrix is None else {"matrix": matrix}

    def _m(self, key, fn):
        if key not in self._memo:
            self._memo[key] = fn()
        return self._memo[key]

    # --- panel ---------------------------------------------------------------------

    @property
    def panel(self) -> DataFrame:
        return self._panel if self._panel is not None else self.ws.panel(self.settings)

    @property
    def train(self) -> DataFrame:
        return self.panel.filter(F.col("is_train"))

    @property
    def test(self) -> DataFrame:
        return self.panel.filter(~F.col("is_train"))

    def anchor(self):
        return self.ws.anchor(self.settings) if self.settings.freq == "2W" else None

    def feature_table(self) -> DataFrame:
        return panel_ops.fill_features(self.panel).select(*FEATURE_TABLE_COLUMNS)

    # --- Markov and state averages -------------------------------------------------

    def transition_counts(self) -> DataFrame:
        return markov.transition_counts(self.train)

    def transition_table(self) -> DataFrame:
        return markov.transition_matrix(self.transition_counts())

    def matrix(self) -> markov.Matrix:
        return self._m("matrix", lambda: markov.collect_matrix(self.transition_table()))

    def averages_table(self) -> DataFrame:
        return value_ops.state_averages(self.train, self.value_col)

    def averages(self) -> list[float]:
        return self._m("averages", lambda: value_ops.collect_averages(self.averages_table()))

    def state_rows(self) -> list[int]:
        """Panel rows per state code, train and test together (the state priors)."""
        return self._m("state_rows", lambda: boosted.label_counts(self.panel, "state_code"))

    def markov_next_state(self) -> DataFrame:
        rows = self.test.select("entity_id", "period_start", "state_code", "next_state_code")
        return markov.markov_forecast(rows, self.matrix(), 1)

    def markov_horizon(self, h: int | None = None, rows: DataFrame | None = None) -> DataFrame:
        h = self.settings.horizon if h is None else h
        rows = self.test if rows is None else rows
        return markov.markov_forecast(rows.select("entity_id", "period_start", "state_code"), self.matrix(), h).withColumn(
            "horizon", F.lit(h)
        )

    # --- horizon pairs ---------------------------------------------------------------

    def pairs(self, h: int | None = None, split: bool = False) -> DataFrame:
        """Test rows (or train rows when ``split`` is True) with a same-split partner h
        periods later, carrying actual_code and actual_value."""
        h = self.settings.horizon if h is None else h
        # Partners share the split, so only its rows need to be shuffled.
        rows = self.panel.filter(F.col("is_train") == F.lit(split))
        return horizon_ops.align_horizon(rows, self.settings.freq, h, self.anchor())

    def scored_pairs(self, h: int | None = None) -> DataFrame:
        """Test pairs with Markov horizon probabilities, soft and hard state-average values."""
        h = self.settings.horizon if h is None else h
        pairs = self.pairs(h).select("entity_id", "period_start", "state_code", "target_period", "actual_code", "actual_value")
        fc = markov.markov_forecast(pairs, self.matrix(), h)
        fc = value_ops.soft_value(fc, self.averages())
        return value_ops.hard_value(fc, self.averages())

    # --- boosted models --------------------------------------------------------------

    def _model_path(self, name: str, features) -> str:
        return self.ws.path("models", self.tag, panel_key(self.settings), settings_key(self.boost), name, "-".join(features))

    def transition_model(self, features=FULL_FEATURES) -> NextStateModel:
        if self.next_state_model is not None:
            return self.next_state_model

        def load_or_fit():
            path = self._model_path("transitions", features)
            if storage.table_exists(self.spark, path):
                return boosted.TransitionModel.load(storage.current_version(self.spark, path), self.spark)
            train = self.feature_table().filter(F.col("is_train"))
            model = boosted.fit_transition_model(train, tuple(features), self.boost)
            target = self._next_version(path)
            model.save(target, self.spark)
            self._mark_done(target)
            return model

        return self._m(("transitions", tuple(features)), load_or_fit)

    def value_regressors(self, features=FULL_FEATURES) -> boosted.ValueRegressors:
        def load_or_fit():
            path = self._model_path("regressors", features)
            if storage.table_exists(self.spark, path):
                return boosted.ValueRegressors.load(storage.current_version(self.spark, path), self.spark)
            train = self.feature_table().filter(F.col("is_train"))
            model = boosted.fit_value_regressors(train, tuple(features), self.boost)
            target = self._next_version(path)
            model.save(target, self.spark)
            self._mark_done(target)
            return model

        return self._m(("regressors", tuple(features)), load_or_fit)

    def direct_model(self, features=FULL_FEATURES):
        from pyspark.ml.regression import GBTRegressionModel

        def load_or_fit():
            path = self._model_path(f"direct-{self.settings.horizon}", features)
            if storage.table_exists(self.spark, path):
                return GBTRegressionModel.load(os.path.join(storage.current_version(self.spark, path), "model"))
            train = self.horizon_training_set(split=True)
            model = boosted.fit_direct_regressor(train, tuple(features), self.boost)
            target = self._next_version(path)
            model.write().overwrite().save(os.path.join(target, "model"))
            self._mark_done(target)
            return model

        return self._m(("direct", tuple(features)), load_or_fit)

    def fit_models(self, *feature_sets, direct: bool = False) -> None:
        """Fit, if not done yet, the transition model and the value regressors on each feature set, all at once."""
        self.panel  # the fits share it, so it is written first
        fits = [lambda fs=fs, fit=fit: fit(fs) for fs in feature_sets or (FULL_FEATURES,) for fit in (self.transition_model, self.value_regressors)]
        fit_together(*fits, *([self.direct_model] if direct else []))

    def _next_version(self, path: str) -> str:
        versions = storage._versions(self.spark, path)
        nxt = versions[-1][0] + 1 if versions else 0
        return os.path.join(path, f"v{nxt:05d}")

    def _mark_done(self, target: str) -> None:
        fs, jpath = storage._fs(self.spark, os.path.join(target, "_SUCCESS"))
        fs.create(jpath, True).close()

    def test_features(self) -> DataFrame:
        return self.feature_table().filter(~F.col("is_train"))

    def boosted_next_state(self, features=FULL_FEATURES) -> DataFrame:
        return self.transition_model(features).next_state(self.test_features())

    def boosted_horizon(self, h: int | None = None, features=FULL_FEATURES, rows: DataFrame | None = None, renormalise: bool = True) -> DataFrame:
        h = self.settings.horizon if h is None else h
        rows = self.test_features() if rows is None else rows
        return self.transition_model(features).horizon(rows, h, renormalise=renormalise).withColumn("horizon", F.lit(h))

    def value_per_state(self, features=FULL_FEATURES, rows: DataFrame | None = None) -> DataFrame:
        rows = self.test_features() if rows is None else rows
        return self.value_regressors(features).predict(rows)

    def horizon_training_set(self, h: int | None = None, split: bool | None = None) -> DataFrame:
        """Feature rows at t with the value at t + h (same split) as target; of one split if ``split`` is given."""
        h = self.settings.horizon if h is None else h
        rows = self.feature_table()
        if split is not None:
            rows = rows.filter(F.col("is_train") == F.lit(split))
        paired = horizon_ops.with_partner(rows, self.settings.freq, h, {"target": "value"}, self.anchor())
        return paired.filter(F.col("has_partner")).select(
            "entity_id", "period_start", "is_train", *FULL_FEATURES, "target"
        )

    # --- one scored table for the horizon reports ----------------------------------

    def horizon_table(self, h: int | None = None, features=FULL_FEATURES, boosted_model: bool = True, regressors: bool = True, random_seed: int | None = 42) -> DataFrame:
        """Test rows with their partner h periods later (``has_partner``, actual_code,
        actual_value) and every forecast as extra columns: Markov probabilities
        ``markov_p{k}`` / ``markov_code``, boosted ``boosted_p{k}`` / ``boosted_code``,
        per-state values ``v_*`` and a random draw ``random_code``.

        All forecasts are projections of the same rows, so the only exchange is the
        per-customer window that finds the partner.
        """
        from statecast.operators import baselines
        from statecast.functions import states as S

        h = self.settings.horizon if h is None else h
        if boosted_model and regressors:
            self.fit_models(features)
        paired = horizon_ops.with_partner(
            boosted.spread_for_scoring(self.test_features(), "entity_id"), self.settings.freq, h, {"actual_code": "state_code", "actual_value": "value"}, self.anchor()
        )
        mp = markov.row_of(markov.matrix_power(self.matrix(), h), F.col("state_code"))
        out = paired.withColumn("_mp", mp).select(
            "*", *[F.col("_mp")[k].alias(f"markov_p{k}") for k in range(3)], S.argmax_array(F.col("_mp")).alias("markov_code")
        ).drop("_mp")
        if boosted_model:
            out = self.transition_model(features).horizon(out, h)
            out = out.withColumnsRenamed(
                {"p_active": "boosted_p0", "p_dormant": "boosted_p1", "p_inactive": "boosted_p2", "predicted_code": "boosted_code"}
            )
        if regressors:
            out = self.value_regressors(features).predict(out)
        if random_seed is not None:
            out = out.withColumn("random_code", baselines.random_code(self.state_rows(), random_seed))
        return out.withColumn("horizon", F.lit(h))

    def state_table(self) -> DataFrame:
        """The horizon table with the state forecasts alone, scored once and stored; the state reports share it."""
        return self._m("states", lambda: storage.stage_table(self.horizon_table(regressors=False), "scored-states"))

    def scored_table(self) -> DataFrame:
        """The state table with each state's value; the value reports share it."""

        def score():
            self.fit_models()
            return storage.stage_table(self.value_regressors().predict(self.state_table()), "scored-values")

        return self._m("scored", score)
