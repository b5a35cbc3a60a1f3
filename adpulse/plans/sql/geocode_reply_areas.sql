SELECT long, lat, fetched_at, (substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 25) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 20) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 15) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 10) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 5) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 0) & 31 AS INTEGER) + 1, 1)) AS geohash, CASE WHEN json_valid(body) AND json_extract_string(body, '$.status') = '1' THEN coalesce(list_filter(list_transform(CAST(json_extract(body, '$.regeocode.addressComponent.businessAreas') AS JSON[]), lambda a: CASE WHEN json_type(a) = 'OBJECT' THEN json_extract_string(a, '$.name') END), lambda n: coalesce(regexp_matches(n, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)), []) ELSE [] END AS areas FROM geocode_replies
