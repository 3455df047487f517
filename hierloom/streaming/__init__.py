"""Incremental and continuous versions of the pipeline's stages."""
