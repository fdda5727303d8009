"""A hierarchical Pitman-Yor language model (Teh, 2006) for scoring documents by perplexity.

In the Chinese restaurant process representation, each context word has a restaurant whose customers
are the words that follow it. All restaurants share one unigram parent, which receives one customer
per table. The parent backs off to a uniform distribution over the vocabulary plus one
out-of-vocabulary token.

The model stores every unigram and bigram in its corpus, so it is never broadcast or collected. It
is hash-partitioned into shards, which also spreads a frequent context's bigrams across all shards.
"""
