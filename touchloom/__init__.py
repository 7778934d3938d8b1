"""Campaign decoding and channel normalisation for marketing data, built on PySpark."""
