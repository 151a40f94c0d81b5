"""Learned weights that predict whether an element is main text from its tag, role and class words.

A feature's weight is the log odds that an element with that feature is part of the main text.
Weights are learned for any word found in labelled pages. The common HTML conventions listed below
only set the priors.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

# An element's (feature, value) pairs. Class and id words each get 1/n, so they are averaged.
Features = tuple[tuple[str, float], ...]

# Prior weights for tags (<...>), ARIA roles (@...) and words in classes and ids.
_FEATURES_BY_PRIOR_WEIGHT = {
    -10.0: (
        "<aside> <dialog> <footer> <header> <menu> <nav> @alert @alertdialog @banner "
        "@complementary @contentinfo @dialog @form @menu @menubar @navigation @search @toolbar "
        "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
        "comments consent cookie cookies footer gdpr header masthead menu modal nav navbar "
        "navigation newsletter pager pagination popup promo sidebar signup sponsored subscribe "
        "toolbar topbar"
    ),
    -5.5: "<form> copyright notice related replies reply share sharing social sponsor widget",
    3.0: "article content entry post story",
}
_PRIOR_WEIGHTS = {
    feature: weight
    for weight, features in _FEATURES_BY_PRIOR_WEIGHT.items()
    for feature in features.split()
}
_PRIOR_ELEMENTS = 20
# Baseline log odds for an element with no features, and the bonus for having its own heading.
_PLAIN, _HEADED = 3.0, 2.0


@dataclass(frozen=True)
class FeatureWeights:
    """Feature weights, based on per-feature counts of elements inside and outside the main text."""

    counts: Mapping[str, tuple[float, float]] = field(default_factory=dict)

    def weight(self, feature: str) -> float:
        prior, (inside, outside) = _PRIOR_WEIGHTS.get(feature, 0), self.counts.get(
            feature, (0, 0)
        )
        inside += _PRIOR_ELEMENTS * _logistic(prior)
        return math.log(inside / (outside + _PRIOR_ELEMENTS * _logistic(-prior)))

    def chance(self, features: Features, has_heading: bool) -> float:
        """Return the probability that an element is main text, given that its parent is."""
        evidence = sum(self.weight(feature) * value for feature, value in features)
        return _logistic(_PLAIN + _HEADED * has_heading + evidence)


def _logistic(log_odds: float) -> float:
    return 1 / (1 + math.exp(-log_odds))
