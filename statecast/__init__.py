"""Customer engagement-state and value forecasting on Spark.

Invoice lines become a dense customer x period panel; each row is labelled active,
inactive or dormant; Markov and gradient-boosted models learn how states change; the
state distribution is rolled forward and turned into expected value; baselines,
error metrics, drift and ablations come back as DataFrames.
"""

from statecast.settings import BoostSettings, PanelSettings

__all__ = ["BoostSettings", "PanelSettings"]
