"""Multi-step jobs: online feature selection, its variants, and analyses of its results."""
