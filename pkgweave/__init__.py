"""pkgweave: mine and infer software package dependencies at corpus scale on Spark.

The library has three stages, each a set of DataFrame-in, DataFrame-out jobs:

* extract the apt and pip packages named in crawled Dockerfiles and requirements files,
* mine frequent package sets and association rules from those package baskets,
* build a package dependency graph and resolve the imports of many Python projects at once
  into ordered install steps, Dockerfiles and requirements lists.

Sub-packages:

``sources``    readers, writers and snapshot tables for the raw inputs
``functions``  column expressions shared by the jobs (name keys, version cuts, URL tests)
``operators``  the jobs themselves, one module per stage
``plans``      end-to-end queries over a folder of input tables
``streaming``  incremental versions of the snapshot, mention, counting and inference jobs
"""

__version__ = "0.1.0"
