"""tessera: table analytics and machine learning as Spark DataFrame jobs.

Four workflows, each built from small DataFrame -> DataFrame operators:

* recommendation: parse rating and catalogue lines, split by timestamp digit,
  tune ALS on a fixed validation split, compare with a mean baseline and
  recommend the top items of a genre per request;
* delay classification: validate dirty flight lines, encode categories,
  rebalance, split and train a decision tree;
* topic clustering: tokenise headlines, learn word vectors, pool them per
  headline, cluster with k-means, label clusters with their nearest words;
* least squares: one distributed pass for the normal equations of a tall
  matrix, then a small ridge solve.

Sub-packages: ``sources`` (tables, parsing, storage), ``functions`` (column
expressions), ``operators`` (the building blocks), ``plans`` (whole jobs over a
folder of tables) and ``streaming`` (incremental versions of the jobs).
"""

__version__ = "0.1.0"
