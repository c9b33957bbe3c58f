"""Toxicity scoring with weak supervision.

Noisy labelling functions (voters) flag documents. A label model estimates each voter's accuracy
from their agreement, and a linear classifier is trained on the inferred labels. See Ratner et al.,
"Data Programming: Creating Large Training Sets, Quickly" (2016).
"""
