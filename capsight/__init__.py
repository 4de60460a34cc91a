"""capsight: outlet-demand analytics on Spark.

Estimates how much each retail outlet could sell if credit, delivery and
storage did not cap it: sale lines are cleaned and rolled up, outlets are
located and enriched with nearby points of interest and a demand grid,
capped sales are detected, and a boosted-tree model, a group frontier and
a peer ceiling are blended into one bounded forecast per outlet.
"""

__version__ = "0.1.0"
