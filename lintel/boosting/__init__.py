"""Gradient-boosted regression trees, trained by distributed histogram aggregation.

MLlib's boosted trees lack leaf regularization, leaf-wise and symmetric growth, and missing value
handling, all of which the price models tune. Here rows are binned once and cached on the
executors. Each Spark job aggregates residuals by tree node and bin, and splits are chosen from the
resulting histograms, whose size is independent of the row count.

See Friedman (2001) for boosting, Chen and Guestrin (2016) for the regularized gain, Ke et al.
(2017) for histogram subtraction and Prokhorenkova et al. (2018) for symmetric trees.
"""
