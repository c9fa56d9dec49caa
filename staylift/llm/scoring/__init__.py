"""Document-level language model scoring with prediction by partial matching (PPM) and a word unigram baseline."""
