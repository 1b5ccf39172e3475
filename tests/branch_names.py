"""Branches of the test tables and the slug each one must get."""

SLUGS = {
    "default": "default",
    "alto alegre - 11": "alto_alegre___11",
    "barra mansa - 14": "barra_mansa___14",
    "boa ventura 7": "boa_ventura_7",
    "cajueiro 16": "cajueiro_16",
    "campo dourado 5": "campo_dourado_5",
    "centro": "centro",
    "filial extinta 5": "filial_extinta_5",
    "ilha verde - 15": "ilha_verde___15",
    "jardim oásis 20": "jardim_oásis_20",
    "lagoa clara - 3": "lagoa_clara___3",
    "maré alta - 8": "maré_alta___8",
    "monte azul 2": "monte_azul_2",
    "pedra lisa - 17": "pedra_lisa___17",
    "porto calmo - 4": "porto_calmo___4",
    "poço fundo 19": "poço_fundo_19",
    "rio manso - 6": "rio_manso___6",
    "serra d'água 10": "serra_d_água_10",
    "são bento - 9": "são_bento___9",
    "três pontas - 18": "três_pontas___18",
    "vale fundo - 1": "vale_fundo___1",
    "vila serena - 12": "vila_serena___12",
    "várzea nova - 13": "várzea_nova___13",
}


def slug(profile: str | None) -> str:
    return SLUGS[(profile or "default").lower()]
