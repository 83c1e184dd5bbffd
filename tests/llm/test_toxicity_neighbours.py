"""The evidence of toxicity scores against a plain search over all words of all examples."""

import math
import random
from collections import Counter

from paddock.llm.toxicity import toxicity_scores


def test_evidence_equals_a_plain_tf_idf_search(spark):
    rng = random.Random(8)
    # Made-up texts: every class has words of its own among common ones; hardly any three words in a row come twice.
    texts = [" ".join(f"w{rng.randrange(300)}" if rng.random() < 0.8 else f"{'bad' if i % 3 == 0 else 'good'}{rng.randrange(9)}"
                      for _ in range(rng.randrange(8, 90))) for i in range(400)]
    labels = {i: int(i % 3 == 0) for i in range(300)}
    bags = [Counter(text.split()) for text in texts]
    seen = Counter(word for bag in bags for word in bag)
    toxic, harmless = (Counter(w for i, label in labels.items() if label == wanted for w in bags[i]) for wanted in (1, 0))
    ones = sum(labels.values())
    zeros = len(labels) - ones

    def weight(word):
        a, b = toxic[word], harmless[word]
        rest = len(labels) - a - b
        phi = abs(a * (zeros - b) - b * (ones - a)) / math.sqrt((a + b) * rest * ones * zeros) if (a + b) * rest else 0
        return phi * (math.log((1 + len(texts)) / (1 + seen[word])) + 1)

    def vector(bag):
        values = {word: (1 + math.log(times)) * weight(word) for word, times in bag.items()}
        length = math.sqrt(sum(value ** 2 for value in values.values()))
        return {word: value / length for word, value in values.items()}

    vectors = [vector(bag) for bag in bags]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = toxicity_scores(docs, spark.createDataFrame(list(labels.items()), "doc_id long, toxic int")).collect()
    assert len(found) == len(texts)
    for row in found:
        own = vectors[row.doc_id]
        cosines = {i: sum(value * vectors[i].get(word, 0) for word, value in own.items()) for i in labels}
        best = sorted(cosines.values(), reverse=True)[:3]
        assert all(abs(cosines[i] - value) < 1e-9 for i, value in zip(row.evidence, best, strict=True))
