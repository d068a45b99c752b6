"""Win models and their evaluation.

A study fits hundreds of models to the same matches, one per candidate and fold. Each model family
fits them together so that they share passes over the data. Its `out_of_fold` function returns
candidate, match_id, label, fold and the probability of a Radiant win from the model trained
without that match's fold.
"""
