"""Build a lexicon table from a published English word list. Such lists provide valences but no modifiers."""

from pyspark.sql import DataFrame, SparkSession

# English degree adverbs and negations. Contractions with n't need no entry.
ENGLISH_MODIFIERS = {
    "booster": """
        absolutely amazingly awfully completely considerably decidedly deeply enormously entirely especially
        exceptionally extremely fabulously fully greatly highly hugely incredibly intensely majorly more most
        particularly purely quite really remarkably so substantially thoroughly totally tremendously unbelievably
        unusually utterly very""",
    "dampener": "almost barely hardly kinda less little marginally occasionally partly scarcely slightly somewhat",
    "negator": """
        aint arent cannot cant couldnt despite didnt doesnt dont hadnt hasnt havent isnt neither never none nope
        nor not nothing nowhere rarely seldom shouldnt wasnt werent without wont wouldnt""",
}


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a tab-separated file of tokens and valences into a lexicon table, and add the English modifiers.

    Extra fields are ignored, duplicate tokens get their mean valence, and modifiers take precedence over words.
    """
    modifiers = spark.createDataFrame(
        [
            (token, kind)
            for kind, tokens in ENGLISH_MODIFIERS.items()
            for token in tokens.split()
        ],
        "token STRING, kind STRING",
    )
    raw_words = spark.read.csv(
        path, "token STRING, valence DOUBLE", sep="\t", quote=""
    ).dropna()
    words = (
        raw_words.selectExpr("lower(token) AS token", "valence")
        .groupBy("token")
        .avg("valence")
    )
    entries = words.selectExpr(
        "token", "'word' AS kind", "CAST(`avg(valence)` AS DECIMAL(4, 2)) AS valence"
    )
    return entries.join(modifiers, "token", "left_anti").unionByName(
        modifiers, allowMissingColumns=True
    )
