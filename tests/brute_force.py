"""Brute-force reference implementations of boosting that evaluate every threshold at every node."""

import numpy as np


def _enumerate_split_masks(pdf):
    """Yield the right-child row mask for every candidate split of a pandas DataFrame."""
    for column in pdf:
        values = pdf[column]
        if values.dtype == object:
            yield from (
                (values == category).to_numpy()
                for category in sorted(values.dropna().unique())
            )
            continue
        for threshold in np.unique(values.dropna()):
            yield (values > threshold).to_numpy()
            yield ~(values <= threshold).to_numpy()


def compute_boosted_predictions(pdf, labels, settings):
    """Fit boosted trees without sampling or noise and return the training set predictions."""
    split_masks = np.array(list(_enumerate_split_masks(pdf)))
    predictions = np.full(len(labels), labels.mean())

    def soft_threshold(total):
        return np.sign(total) * np.maximum(abs(total) - settings.l1, 0)

    def score(mask):
        return soft_threshold(mask @ residuals) ** 2 / (
            np.maximum(mask.sum(-1), 1) + settings.l2
        )

    def meets_min_leaf_rows(mask):
        return (
            np.minimum((split_masks & mask).sum(1), (~split_masks & mask).sum(1))
            >= settings.min_leaf_rows
        )

    def compute_gains(mask):
        gain = score(split_masks & mask) + score(~split_masks & mask) - score(mask)
        return np.where(meets_min_leaf_rows(mask) & (gain > 1e-9), gain, 0)

    def compute_leaf_value(mask):
        return (
            settings.learning_rate
            * soft_threshold(mask @ residuals)
            / (mask.sum() + settings.l2)
        )

    def split_node(node, split_index):
        mask, depth, node_value = node
        child_masks = (
            mask & ~split_masks[split_index],
            mask & split_masks[split_index],
        )
        child_values = (
            map(compute_leaf_value, child_masks)
            if meets_min_leaf_rows(mask)[split_index]
            else (node_value, node_value)
        )
        return list(zip(child_masks, [depth + 1] * 2, child_values))

    for _ in range(settings.trees):
        residuals, root_mask = labels - predictions, np.ones(len(labels), bool)
        nodes = [(root_mask, 0, compute_leaf_value(root_mask))]
        while len(nodes) < settings.leaf_limit:
            gains = np.array(
                [
                    compute_gains(node[0]) * (node[1] != settings.max_depth)
                    for node in nodes
                ]
            )
            if not gains.any():
                break
            if settings.growth == "symmetric":
                nodes = [
                    child
                    for node in nodes
                    for child in split_node(node, gains.sum(0).argmax())
                ]
                continue
            is_depthwise = settings.growth == "depthwise"
            splittable_indices = np.flatnonzero(gains.any(axis=1))
            best_index = min(
                splittable_indices,
                key=lambda i: (is_depthwise * nodes[i][1], -gains[i].max()),
            )
            nodes += split_node(nodes.pop(best_index), gains[best_index].argmax())
        predictions = predictions + sum(
            mask * leaf_value for mask, _, leaf_value in nodes
        )
    return predictions


def compute_stump_rules(pdf, labels, num_stumps, min_side_rows):
    """Compute the expected output rows of ``fit_boosted_stumps`` by fully sorting each column."""
    residuals, rules = labels - labels.mean(), []
    for iteration in range(1, num_stumps + 1):
        candidates, total, num_rows = [], residuals.sum(), len(labels)
        for column in pdf:
            values = pdf[column].to_numpy(float)
            order = np.flatnonzero(np.isfinite(values))
            order = order[values[order].argsort()]
            thresholds, counts = np.unique(values[order], return_counts=True)
            prefix_sums = residuals[order].cumsum()
            for threshold, left_count in zip(
                thresholds.tolist(), counts.cumsum().tolist()
            ):
                if min(left_count, num_rows - left_count) >= min_side_rows:
                    left_sum = prefix_sums[left_count - 1]
                    gain = (
                        left_sum**2 / left_count
                        + (total - left_sum) ** 2 / (num_rows - left_count)
                        - total**2 / num_rows
                    )
                    candidates.append((column, threshold, left_count, gain))
        best_gain = max((candidate[-1] for candidate in candidates), default=0)
        if best_gain <= 1e-9:
            break
        best_split = min(
            candidate
            for candidate in candidates
            if candidate[-1] >= best_gain * (1 - 1e-9)
        )
        values = pdf[best_split[0]].to_numpy(float)
        left_mask = np.isfinite(values) & (values <= best_split[1])
        leaf_values = (
            0.1 * residuals[left_mask].mean(),
            0.1 * residuals[~left_mask].mean(),
        )
        residuals = residuals - np.where(left_mask, *leaf_values)
        rules.append(
            (iteration, *best_split, *leaf_values, np.sqrt(np.mean(residuals**2)))
        )
    return rules
