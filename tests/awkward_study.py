"""A small test study covering edge cases. All data is synthetic, including the malformed values."""

import math
import random
from datetime import datetime, timedelta

from strandline.functions.kmers import RESIDUES
from tests import brute_force
from tests.support import (
    ADENOMA,
    CARCINOMA,
    CONTROLS,
    lineage,
    profile_row,
    random_text,
    make_read_rows,
    variant_row,
)

SPECIAL_CHARS_SAMPLE = "_a/b c+é.1_chunk_%41"
TITLES = {
    "007": CONTROLS,
    "deep": CONTROLS,
    "twin1": ADENOMA,
    "twin2": ADENOMA,
    SPECIAL_CHARS_SAMPLE: CARCINOMA,
    "Zed": CARCINOMA,
    "no_species": CARCINOMA,
    "all_zero": CONTROLS,
    "alone": 'Témoin "négatif", 5 µl',
    "untitled": None,
}


def _markers(rng: random.Random) -> list[tuple]:
    genes = [random_text(rng, 150) for _ in range(5)]
    shared_seq = random_text(rng, 40)
    return [
        (9, lineage("a"), genes[0] + shared_seq),
        (4, lineage("b"), genes[0] + shared_seq),
        (
            5,
            lineage("b"),
            brute_force.reverse_complement(genes[1] + shared_seq).lower(),
        ),
        (-2, lineage("sp._1", "other"), shared_seq[:30] + "N" + genes[2] + "G" * 30),
        (7, lineage("sp._1"), genes[3] + shared_seq),
        (8, lineage("sp._1"), "ACGT"),
        (3, lineage("never_hit"), genes[4]),
    ]


def _reads(rng: random.Random, markers: list[tuple]) -> list[tuple]:
    def make_fragments(n: int) -> list[tuple]:
        seqs = [rng.choice(markers[:5])[2][rng.randrange(160) :][:60] for _ in range(n)]
        return [(seq, random_text(rng, len(seq), "#/05>?IIII")) for seq in seqs]

    insert = random_text(rng, 20)
    malformed_reads = [
        (None, None),
        ("ACGT", None),
        (None, "IIII"),
        ("", ""),
        ("ACGT", "III"),
    ]
    boundary_cases = [
        (insert, "/" * 8 + "0" * 12),
        (insert, "/" * 9 + "0" * 11),
        (insert, "4" * 20),
        (insert[:19] + "é", "I" * 18 + " €"),
        insert + "NNnnN",
        insert + "NNNNNN",
        insert[:15],
        insert[:14],
        "GTCAGTTCGACC" + insert,
        (insert + "gtcagttcgacc" + "A" + "GTCAGTTCGACC"),
        insert + "GTCAGTTCGAC",
        "TACCGGATTCAG" + insert + "CATGGCTAACGT",
    ]
    reads_by_sample = {
        "deep": make_fragments(90) + ["G" * 70] * 40,
        "007": make_fragments(10) + boundary_cases + malformed_reads,
        SPECIAL_CHARS_SAMPLE: make_fragments(8),
        "unlisted": make_fragments(4),
        "": make_fragments(3),
        "alone": [insert + "GTCAGTTCGACC"] * 2,
        "ruined": malformed_reads,
    }
    base_time = datetime(2025, 1, 31, 23, 59, 59)
    return [
        (*row[:5], base_time + timedelta(seconds=rng.choice([0, 1, -(10**6)])))
        for row in make_read_rows(reads_by_sample, -20)
    ]


def _chunk_profiles(rng: random.Random) -> list[tuple]:
    clades = [lineage(name) for name in ("a", "B", "sp._1", "é", "z")] + [
        lineage("a", "other"),
        "k__B",
        "k__B||",
    ]
    rows = [
        profile_row(
            sample, chunk, clade, rng.uniform(0, 50), datetime(2025, 1 + chunk % 3, 1)
        )
        for sample, chunks in {
            "deep": range(0, 40, 2),
            "007": [1],
            SPECIAL_CHARS_SAMPLE: [0, 4],
            "Zed": [2],
            "alone": [0],
        }.items()
        for chunk in chunks
        for clade in rng.sample(clades, 5)
    ]
    rows += rows[:7] + [
        profile_row("007", 1, lineage("z"), value, datetime(2025, 2, 2))
        for value in (1.0, 1.0, 4.0)
    ]
    rows += [
        profile_row("Zed", 3, lineage("bad"), value)
        for value in (None, math.nan, math.inf, -1.0)
    ]
    rows += [
        profile_row(sample, 0, lineage(name), 0.1 * len(name))
        for sample in ("twin1", "twin2")
        for name in ("a", "sp._1")
    ]
    return rows + [
        profile_row("Zed", 3, lineage("a") + "|t__strain", 3.0),
        profile_row("Zed", 3, lineage("always_zero"), 0.0),
        profile_row("", 0, lineage("z"), 2.0),
        profile_row("no_species", 0, "UNKNOWN", 100.0),
        profile_row("unlisted_empty", 0, "UNKNOWN", 100.0),
        profile_row("all_zero", 0, lineage("dropped"), 0.0),
        profile_row("untitled", 0, lineage("only_untitled"), 5.0),
        profile_row("unlisted", 0, lineage("a"), 5.0),
        profile_row("unlisted", 0, lineage("a"), None, datetime(2025, 3, 1)),
    ]


def _contigs(rng: random.Random) -> list[tuple]:
    gene = "ATG" + "GCA" * 14 + "ATG" + "GNA" + "Gé€" + "AAA" * 11 + "TAG"
    seqs = [
        gene,
        gene[:3] + gene[6:],
        "C" + brute_force.reverse_complement(gene).lower(),
        gene[:-3],
        None,
        "",
        "AT",
    ]
    seqs += [random_text(rng, length) for length in (499, 500, 500, 1000, 2000, 6000)]
    return [
        (i, ["deep", SPECIAL_CHARS_SAMPLE][i % 2], i % 3, "same name", seq)
        for i, seq in enumerate(seqs)
    ] + [(99, "007", 0, "x", "")]


def _orthologs(rng: random.Random) -> list[tuple]:
    base_seqs = [random_text(rng, 40, RESIDUES) for _ in range(5)]
    motif = random_text(rng, 12, RESIDUES)
    return [
        (6, base_seqs[0] + motif, "kinase", ["p1", "p2", "p2", None]),
        (2, base_seqs[0] + motif, 'β "lyase",\tlike', ["p3", "p1", "p2"]),
        (3, base_seqs[1].lower() + motif, None, []),
        (4, motif[:9] + base_seqs[2] + "AAAAAAA", "kinase", None),
        (5, base_seqs[3] + motif + "*", "ligase", ["p1", "p3"]),
        (1, "MK", "short", ["p4"]),
    ]


def _proteins(rng: random.Random, orthologs: list[tuple]) -> list[tuple]:
    seqs = [rng.choice(orthologs)[1][rng.randrange(45) :][:20] + "*" for _ in range(60)]
    seqs += [None, "MKV", "XXXXXXXX", "a" * 30, orthologs[0][1] + orthologs[4][1]]
    return [
        (i, rng.choice(list(TITLES)[3:]), i % 2, "k_1 # 2", seq)
        for i, seq in enumerate(seqs)
    ]


def _variants(rng: random.Random) -> list[dict]:
    values_by_column = {
        "chromosome": ["1", "22", "23", "01", "X", "x", "Y", "MT", "Un", "na", None],
        "alternate_allele_vcf": ["A", "T", "G", "C", "a", "AT", "na", None],
        "phenotype_list": [
            "Kabuki syndrome",
            "Kabuki syndrome 1",
            ' "a", b\\|é\t',
            "",
            None,
        ],
        "oncogenicity": ["Oncogenic", "Likely oncogenic", "oncogenic", None],
        "origin_simple": ["germline/somatic", "not applicable", "somatic", None],
        "position_vcf": [-1, None],
        "variant_type": ["Deletion", None],
    }
    overrides = [
        {column: value}
        for column, values in values_by_column.items()
        for value in values
    ] + [{}] * 12
    rows = [
        variant_row(100 - 2 * i, rng.choice(["Benign", "Pathogenic"]), **override)
        for i, override in enumerate(overrides)
    ]
    return rows + [
        variant_row(200 + i, significance)
        for i, significance in enumerate(["Benign ", "Uncertain significance", None])
    ]


def _scores(rng: random.Random) -> list[tuple]:
    rows = [(i, "tied", rng.randrange(2), rng.randrange(11) / 10) for i in range(80)]
    rows += [(i, "smooth", i // 4 % 2, i / 10 - 2) for i in range(60)]
    rows += [(i, "one_class", 1, 0.25 * (i % 2)) for i in range(3)] + [
        (0, "signed_zero", 1, 0.0),
        (1, "signed_zero", 0, -0.0),
    ]
    return rows + [
        (0, name, label, score)
        for name in ("tied", "void")
        for label, score in [
            (None, 0.5),
            (2, 0.5),
            (1, None),
            (1, math.nan),
            (0, math.inf),
        ]
    ]


def build_edge_case_tables() -> dict[str, list]:
    rng = random.Random(5)
    markers = _markers(rng)
    orthologs = _orthologs(rng)
    files = [
        ("a.clean.single.fq", "host/a/1.gz;host/b/2.gz"),
        ("clean_single", " bare "),
        ("CLEAN.SINGLE", "h/x"),
        (None, "h/x"),
    ]
    files += [("clean.single", ""), ("clean.single", None), ("clean.pair", "h/x")]
    return {
        "run_manifest": [
            (sample, title, *files[i % 7])
            for i, (sample, title) in enumerate(TITLES.items())
        ],
        "markers": markers,
        "seq_reads": _reads(rng, markers),
        "chunk_profiles": _chunk_profiles(rng),
        "contigs": _contigs(rng),
        "orthologs": orthologs,
        "proteins": _proteins(rng, orthologs),
        "variant_summary": _variants(rng),
        "holdout_scores": _scores(rng),
    }
