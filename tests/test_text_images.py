import collections
import re
import unicodedata

import numpy as np
import pytest
from tessera.plans import images
from tessera.sources.tables import read_table


def test_images_prepare_and_augment(spark, sf001):
    emb = read_table(spark, sf001, "embeddings")
    imgs = images.stand_in_images(emb)
    prepared = images.prepare_images_df(imgs, size=16, scaling="symmetric").collect()
    assert all(len(r["pixels"]) == 256 and -1.0 - 1e-9 <= min(r["pixels"]) and max(r["pixels"]) <= 1.0 + 1e-9
               for r in prepared)
    # Resizing a constant image keeps it constant.
    flat = np.full((8, 8), 100.0)
    assert np.allclose(images._resize_bilinear(flat, 16, 16), 100.0)
    aug = images.augment_images_df(imgs, copies=2).collect()
    assert len(aug) == 2 * imgs.count() and all(0 <= min(r["pixels"]) and max(r["pixels"]) <= 255 for r in aug)
    again = images.augment_images_df(imgs, copies=2).collect()
    assert sorted((r["image_id"], r["copy"], tuple(r["pixels"])) for r in aug) == \
        sorted((r["image_id"], r["copy"], tuple(r["pixels"])) for r in again)
