"""Training data filtering and sampling: toxicity filtering, benchmark decontamination and domain mixing."""
