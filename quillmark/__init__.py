"""quillmark: a Spark-native stylometry engine.

It measures how texts are written (vocabulary richness, word entropy,
sentence lengths, frequent words and the spacing of commas and marker words),
keeps a feature store of enrolled authors, builds per-author profiles and
names the most likely author of texts of unknown origin.  Every operator is a
lazy ``DataFrame -> DataFrame`` function built from Spark expressions, so a
whole corpus is processed by one plan keyed by document.
"""

__version__ = "0.1.0"
