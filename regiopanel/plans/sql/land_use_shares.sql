-- land_use_shares: rows as computed from the typed tables (typed_tables.sql precedes this text).
SELECT regio_key, regio, jaar, CASE WHEN totale_oppervlakte <> 0 THEN totaal_verkeersterrein / CAST(totale_oppervlakte AS DOUBLE) END AS totaal_verkeersterrein_relative, CASE WHEN totale_oppervlakte <> 0 THEN spoorterrein / CAST(totale_oppervlakte AS DOUBLE) END AS spoorterrein_relative, CASE WHEN totale_oppervlakte <> 0 THEN wegverkeersterrein / CAST(totale_oppervlakte AS DOUBLE) END AS wegverkeersterrein_relative, CASE WHEN totale_oppervlakte <> 0 THEN vliegveld / CAST(totale_oppervlakte AS DOUBLE) END AS vliegveld_relative, CASE WHEN totale_oppervlakte <> 0 THEN totaal_bebouwd_terrein / CAST(totale_oppervlakte AS DOUBLE) END AS totaal_bebouwd_terrein_relative, CASE WHEN totale_oppervlakte <> 0 THEN woonterrein / CAST(totale_oppervlakte AS DOUBLE) END AS woonterrein_relative, CASE WHEN totale_oppervlakte <> 0 THEN terrein_voor_detailhandel_en_horeca / CAST(totale_oppervlakte AS DOUBLE) END AS terrein_voor_detailhandel_en_horeca_relative, CASE WHEN totale_oppervlakte <> 0 THEN terrein_voor_openbare_voorzieningen / CAST(totale_oppervlakte AS DOUBLE) END AS terrein_voor_openbare_voorzieningen_relative, CASE WHEN totale_oppervlakte <> 0 THEN terrein_voor_sociaal_culturele_voorz / CAST(totale_oppervlakte AS DOUBLE) END AS terrein_voor_sociaal_culturele_voorz_relative, CASE WHEN totale_oppervlakte <> 0 THEN bedrijventerrein / CAST(totale_oppervlakte AS DOUBLE) END AS bedrijventerrein_relative, CASE WHEN totale_oppervlakte <> 0 THEN totaal_semi_bebouwd_terrein / CAST(totale_oppervlakte AS DOUBLE) END AS totaal_semi_bebouwd_terrein_relative, CASE WHEN totale_oppervlakte <> 0 THEN stortplaats / CAST(totale_oppervlakte AS DOUBLE) END AS stortplaats_relative, CASE WHEN totale_oppervlakte <> 0 THEN wrakkenopslagplaats / CAST(totale_oppervlakte AS DOUBLE) END AS wrakkenopslagplaats_relative, CASE WHEN totale_oppervlakte <> 0 THEN begraafplaats / CAST(totale_oppervlakte AS DOUBLE) END AS begraafplaats_relative, CASE WHEN totale_oppervlakte <> 0 THEN delfstofwinplaats / CAST(totale_oppervlakte AS DOUBLE) END AS delfstofwinplaats_relative, CASE WHEN totale_oppervlakte <> 0 THEN bouwterrein / CAST(totale_oppervlakte AS DOUBLE) END AS bouwterrein_relative, CASE WHEN totale_oppervlakte <> 0 THEN semi_verhard_overig_terrein / CAST(totale_oppervlakte AS DOUBLE) END AS semi_verhard_overig_terrein_relative, CASE WHEN totale_oppervlakte <> 0 THEN totaal_recreatieterrein / CAST(totale_oppervlakte AS DOUBLE) END AS totaal_recreatieterrein_relative, CASE WHEN totale_oppervlakte <> 0 THEN park_en_plantsoen / CAST(totale_oppervlakte AS DOUBLE) END AS park_en_plantsoen_relative, CASE WHEN totale_oppervlakte <> 0 THEN sportterrein / CAST(totale_oppervlakte AS DOUBLE) END AS sportterrein_relative, CASE WHEN totale_oppervlakte <> 0 THEN volkstuin / CAST(totale_oppervlakte AS DOUBLE) END AS volkstuin_relative, CASE WHEN totale_oppervlakte <> 0 THEN dagrecreatief_terrein / CAST(totale_oppervlakte AS DOUBLE) END AS dagrecreatief_terrein_relative, CASE WHEN totale_oppervlakte <> 0 THEN verblijfsrecreatief_terrein / CAST(totale_oppervlakte AS DOUBLE) END AS verblijfsrecreatief_terrein_relative, CASE WHEN totale_oppervlakte <> 0 THEN totaal_agrarisch_terrein / CAST(totale_oppervlakte AS DOUBLE) END AS totaal_agrarisch_terrein_relative, CASE WHEN totale_oppervlakte <> 0 THEN terrein_voor_glastuinbouw / CAST(totale_oppervlakte AS DOUBLE) END AS terrein_voor_glastuinbouw_relative, CASE WHEN totale_oppervlakte <> 0 THEN overig_agrarisch_terrein / CAST(totale_oppervlakte AS DOUBLE) END AS overig_agrarisch_terrein_relative, CASE WHEN totale_oppervlakte <> 0 THEN totaal_bos_en_open_natuurlijk_terrein / CAST(totale_oppervlakte AS DOUBLE) END AS totaal_bos_en_open_natuurlijk_terrein_relative, CASE WHEN totale_oppervlakte <> 0 THEN bos / CAST(totale_oppervlakte AS DOUBLE) END AS bos_relative, CASE WHEN totale_oppervlakte <> 0 THEN open_droog_natuurlijk_terrein / CAST(totale_oppervlakte AS DOUBLE) END AS open_droog_natuurlijk_terrein_relative, CASE WHEN totale_oppervlakte <> 0 THEN open_nat_natuurlijk_terrein / CAST(totale_oppervlakte AS DOUBLE) END AS open_nat_natuurlijk_terrein_relative, CASE WHEN totale_oppervlakte <> 0 THEN totaal_binnenwater / CAST(totale_oppervlakte AS DOUBLE) END AS totaal_binnenwater_relative, CASE WHEN totale_oppervlakte <> 0 THEN ijsselmeer_markermeer / CAST(totale_oppervlakte AS DOUBLE) END AS ijsselmeer_markermeer_relative, CASE WHEN totale_oppervlakte <> 0 THEN afgesloten_zeearm / CAST(totale_oppervlakte AS DOUBLE) END AS afgesloten_zeearm_relative, CASE WHEN totale_oppervlakte <> 0 THEN rijn_en_maas / CAST(totale_oppervlakte AS DOUBLE) END AS rijn_en_maas_relative, CASE WHEN totale_oppervlakte <> 0 THEN randmeer / CAST(totale_oppervlakte AS DOUBLE) END AS randmeer_relative, CASE WHEN totale_oppervlakte <> 0 THEN spaarbekken / CAST(totale_oppervlakte AS DOUBLE) END AS spaarbekken_relative, CASE WHEN totale_oppervlakte <> 0 THEN recreatief_binnenwater / CAST(totale_oppervlakte AS DOUBLE) END AS recreatief_binnenwater_relative, CASE WHEN totale_oppervlakte <> 0 THEN binnenwater_voor_delfstofwinning / CAST(totale_oppervlakte AS DOUBLE) END AS binnenwater_voor_delfstofwinning_relative, CASE WHEN totale_oppervlakte <> 0 THEN vloei_en_of_slibveld / CAST(totale_oppervlakte AS DOUBLE) END AS vloei_en_of_slibveld_relative, CASE WHEN totale_oppervlakte <> 0 THEN overig_binnenwater / CAST(totale_oppervlakte AS DOUBLE) END AS overig_binnenwater_relative, CASE WHEN totale_oppervlakte <> 0 THEN totaal_buitenwater / CAST(totale_oppervlakte AS DOUBLE) END AS totaal_buitenwater_relative, CASE WHEN totale_oppervlakte <> 0 THEN waddenzee_eems_dollard / CAST(totale_oppervlakte AS DOUBLE) END AS waddenzee_eems_dollard_relative, CASE WHEN totale_oppervlakte <> 0 THEN oosterschelde / CAST(totale_oppervlakte AS DOUBLE) END AS oosterschelde_relative, CASE WHEN totale_oppervlakte <> 0 THEN westerschelde / CAST(totale_oppervlakte AS DOUBLE) END AS westerschelde_relative, CASE WHEN totale_oppervlakte <> 0 THEN noordzee / CAST(totale_oppervlakte AS DOUBLE) END AS noordzee_relative FROM municipal_land_use
