"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import itertools
import math
from collections import Counter
from collections.abc import Iterable

import numpy as np

from strandline.functions.kmers import RESIDUES


def reverse_complement(seq: str) -> str:
    return seq.translate(str.maketrans("ACGT", "TGCA"))[::-1]


def canonical(seq: str) -> str:
    return min(seq, reverse_complement(seq))


def stretches(seq: str | None, k: int, alphabet: str = "ACGT") -> list[str]:
    seq = (seq or "").upper()
    return [
        seq[i : i + k]
        for i in range(len(seq) - k + 1)
        if not seq[i : i + k].strip(alphabet)
    ]


def kmer_counts(seqs: Iterable[str | None], k: int) -> Counter:
    return Counter(canonical(kmer) for seq in seqs for kmer in stretches(seq, k))


def contigs(seqs: Iterable[str | None], k: int = 21, min_length: int = 500) -> set[str]:
    solid_kmers = {kmer for kmer, n in kmer_counts(seqs, k).items() if n > 1}
    solid_kmers |= set(map(reverse_complement, solid_kmers))
    edges = {}
    for kmer in solid_kmers:
        successors = [
            kmer[1:] + base for base in "ACGT" if kmer[1:] + base in solid_kmers
        ]
        siblings = [
            base + kmer[1:] for base in "ACGT" if base + kmer[1:] in solid_kmers
        ]
        if len(successors) == len(siblings) == 1 and canonical(
            successors[0]
        ) != canonical(kmer):
            edges[kmer] = successors[0]
    unitigs, visited = set(), set()
    for start in [*(solid_kmers - set(edges.values())), *sorted(solid_kmers)]:
        if canonical(start) not in visited:
            path = [start]
            while edges.get(path[-1], start) != start:
                path.append(edges[path[-1]])
            visited.update(map(canonical, path))
            unitigs.add(canonical(start + "".join(kmer[-1] for kmer in path[1:])))
    return {seq for seq in unitigs if len(seq) >= min_length}


def best_ortholog(
    protein: str, peptides_by_ortholog: dict[int, set]
) -> tuple[int | None, int]:
    query_peptides = set(stretches(protein, 5, RESIDUES))
    best_match = min(
        peptides_by_ortholog,
        key=lambda ortholog: (
            -len(query_peptides & peptides_by_ortholog[ortholog]),
            ortholog,
        ),
    )
    n_shared = len(query_peptides & peptides_by_ortholog[best_match])
    return (best_match if n_shared else None), n_shared


def bray_curtis(matrix: np.ndarray) -> np.ndarray:
    return np.array(
        [
            np.abs(row - matrix).sum(axis=1) / (row + matrix).sum(axis=1)
            for row in matrix
        ]
    )


def pseudo_f(distances: np.ndarray, labels: Iterable) -> float:
    labels, half_squares = np.array(list(labels)), distances**2 / 2
    group_masks = [labels == label for label in set(labels)]
    ss_within = sum(
        half_squares[mask][:, mask].sum() / mask.sum() for mask in group_masks
    )
    return float(
        (half_squares.sum() / len(labels) - ss_within)
        / (len(group_masks) - 1)
        / (ss_within / (len(labels) - len(group_masks)))
    )


def double_centre(distances: np.ndarray) -> np.ndarray:
    centring_matrix = np.eye(len(distances)) - 1 / len(distances)
    return centring_matrix @ (distances**2 / -2) @ centring_matrix


def adjusted_sums_of_squares(
    distances: np.ndarray, studies: Iterable, labels: Iterable
) -> tuple:
    """Use hat matrices to compute the study, label and residual sums of squares, the label and residual df, and F."""
    gower_matrix = double_centre(distances)
    study_design, label_design = (
        np.equal.outer(factor, np.unique(factor)) * 1.0
        for factor in (list(studies), list(labels))
    )
    designs = study_design, np.hstack([study_design, label_design])
    ss_study, ss_model = (
        float(np.trace(design @ np.linalg.pinv(design, 1e-10) @ gower_matrix))
        for design in designs
    )
    n_studies, rank = map(int, map(np.linalg.matrix_rank, designs))
    ss_residual = float(gower_matrix.trace()) - ss_model
    df_label = rank - n_studies
    df_residual = len(gower_matrix) - rank
    f_stat = (
        (ss_model - ss_study) / df_label / (ss_residual / df_residual)
        if df_label and df_residual and ss_residual > 1e-9
        else None
    )
    return ss_study, ss_model - ss_study, ss_residual, df_label, df_residual, f_stat


def principal_coordinates(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all eigenvalues in descending order and the coordinates on the first two axes."""
    eigenvalues, eigenvectors = np.linalg.eigh(double_centre(distances))
    coordinates = eigenvectors[:, :-3:-1] * np.sqrt(eigenvalues[:-3:-1])
    return eigenvalues[::-1], coordinates * np.sign(
        coordinates[np.abs(coordinates).argmax(axis=0), [0, 1]]
    )


def average_linkage(distances: dict[tuple[str, str], float]) -> list[tuple]:
    clusters = {name: [name] for pair in distances for name in pair}

    def mean_distance(a: str, b: str) -> float:
        return float(
            np.mean(
                [
                    distances[min(x, y), max(x, y)]
                    for x in clusters[a]
                    for y in clusters[b]
                ]
            )
        )

    merges = []
    while len(clusters) > 1:
        a, b = min(
            itertools.combinations(sorted(clusters), 2),
            key=lambda pair: (round(mean_distance(*pair), 12), pair),
        )
        merges.append((a, b, mean_distance(a, b), len(clusters[a] + clusters[b])))
        clusters[a] += clusters.pop(b)
    return merges


def f_upper_tail(f_stat: float, df1: int, df2: int) -> float:
    """Compute the F upper-tail probability by quadrature of the beta integral, over an angle to avoid endpoint singularities."""
    nodes, weights = np.polynomial.legendre.leggauss(200)
    upper_limit = math.atan2(math.sqrt(df2), math.sqrt(df1 * f_stat))
    angles = (nodes + 1) * upper_limit / 2
    log_scale = (
        math.lgamma((df1 + df2) / 2) - math.lgamma(df1 / 2) - math.lgamma(df2 / 2)
    )
    return float(
        upper_limit
        * weights
        @ np.exp(
            log_scale
            + (df2 - 1) * np.log(np.sin(angles))
            + (df1 - 1) * np.log(np.cos(angles))
        )
    )


def anova(values: np.ndarray, labels: Iterable) -> tuple[int, int, float, float]:
    labels = np.array(list(labels))
    groups = [values[labels == label] for label in set(labels)]
    df1 = len(groups) - 1
    df2 = len(values) - len(groups)
    ss_between = sum(
        len(group) * (group.mean() - values.mean()) ** 2 for group in groups
    )
    f_stat = float(
        ss_between / df1 / (sum(len(group) * group.var() for group in groups) / df2)
    )
    return df1, df2, f_stat, f_upper_tail(f_stat, df1, df2)


def least_squares(observations: list[tuple[str, str, float]]) -> list[tuple]:
    """Fit OLS on the full title and species design matrix, and return (term, estimate, standard error, t, p) rows."""
    titles, species, response = map(np.array, zip(*observations))
    columns = {"Intercept": np.ones(len(response))}
    columns |= {
        f"sample_title[T.{level}]": titles == level for level in sorted(set(titles))[1:]
    }
    columns |= {
        f"Species[T.{level}]": species == level for level in sorted(set(species))[1:]
    }
    design = np.column_stack(list(columns.values()))
    estimates, (ss_residual,), *_ = np.linalg.lstsq(design, response)
    df_residual = len(response) - len(columns)
    std_errors = np.sqrt(
        np.linalg.inv(design.T @ design).diagonal() * ss_residual / df_residual
    )
    return [
        (
            term,
            estimate,
            std_error,
            estimate / std_error,
            f_upper_tail((estimate / std_error) ** 2, 1, df_residual),
        )
        for term, estimate, std_error in zip(
            columns, estimates.tolist(), std_errors.tolist()
        )
    ]
